-- Insurer-approval time per claim while its latest stage is insurer approved.
SELECT claim_id, CASE WHEN status = 'INSURANCE_APPROVED' THEN updated_at END AS claim_approved
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
      FROM claim_histories)
WHERE rn = 1
