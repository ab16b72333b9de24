-- Latest history row per claim (a NULL time ranks first, ties to the greatest id) and its stage.
SELECT claim_id, id AS history_id,
       CASE
         WHEN status = 'REQUEST_DOCUMENT' AND contains(note, 'PLATFORM') THEN 'PLATFORM PROCESS'
         WHEN contains(status, 'REJECT') THEN '5.REJECTED'
         WHEN status = 'REQUEST_DOCUMENT' AND contains(note, 'INSURER') THEN 'INSURANCE PROCESS'
         WHEN status = 'INITIATED' THEN '1.INITIATED'
         WHEN status = 'INSURANCE_APPROVED' THEN '3.INSURER APPROVED'
         WHEN status = 'PLATFORM_APPROVED' THEN '2.PLATFORM VERIFIED'
         WHEN status = 'PAID' THEN '4.PAID'
         ELSE status
       END AS stage,
       updated_at AS status_time
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
      FROM claim_histories)
WHERE rn = 1
