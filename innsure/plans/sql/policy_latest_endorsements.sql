-- Live policies left-joined on transaction id to their latest endorsement of each type.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partner_transaction_id, endorsment_type
                                              ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
                 FROM endorsments) WHERE rn = 1
)
SELECT p.id AS policy_id, p.transaction_id, e.endorsment_type, e.updated_at AS last_endorse_time,
       e.endorsment_time AS endorse_started_time, e.id AS endorsement_id
FROM policies p
LEFT JOIN latest e ON e.partner_transaction_id = p.transaction_id
WHERE p.transaction_id IS NOT NULL AND NOT contains(p.transaction_id, 'TEST')
  AND NOT contains(p.transaction_id, 'TES') AND NOT contains(p.transaction_id, 'PARTNER-RELEASE')
