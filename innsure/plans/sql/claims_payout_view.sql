-- Current claims of live policies with benefit, latest stage, approval time and each payout.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM claims)
  WHERE rn = 1
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
                 FROM claim_histories) WHERE rn = 1
)
SELECT c.id AS claim_id, c.policy_id, be.name AS claim_benefit, be.threshold AS benefit_amount,
       CASE
         WHEN h.status = 'REQUEST_DOCUMENT' AND contains(h.note, 'PLATFORM') THEN 'PLATFORM PROCESS'
         WHEN contains(h.status, 'REJECT') THEN '5.REJECTED'
         WHEN h.status = 'REQUEST_DOCUMENT' AND contains(h.note, 'INSURER') THEN 'INSURANCE PROCESS'
         WHEN h.status = 'INITIATED' THEN '1.INITIATED'
         WHEN h.status = 'INSURANCE_APPROVED' THEN '3.INSURER APPROVED'
         WHEN h.status = 'PLATFORM_APPROVED' THEN '2.PLATFORM VERIFIED'
         WHEN h.status = 'PAID' THEN '4.PAID'
         ELSE h.status
       END AS claim_last_status,
       h.updated_at AS status_time,
       CASE WHEN h.status = 'INSURANCE_APPROVED' THEN h.updated_at END AS claim_approved,
       pay.id AS payment_id, pay.amount AS claim_amount, pay.created_at AS claim_payment_time
FROM cur c
JOIN policies p ON p.id = c.policy_id
LEFT JOIN lookups be ON be.kind = 'benefit' AND be.id = c.benefit_id
LEFT JOIN latest h ON h.claim_id = c.id
LEFT JOIN claim_payment_amounts pay ON pay.claim_id = c.id
WHERE p.transaction_id IS NOT NULL AND NOT contains(p.transaction_id, 'TEST')
  AND NOT contains(p.transaction_id, 'TES') AND NOT contains(p.transaction_id, 'PARTNER-RELEASE')
