-- Newest endorsement per (partner transaction, type); NULL time first, ties to the greatest id.
SELECT id, partner_transaction_id, endorsment_type, endorsment_time, payload, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY partner_transaction_id, endorsment_type
                                   ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
      FROM endorsments)
WHERE rn = 1
