-- Reporting stage of every claim history row; first matching rule wins.
SELECT id, claim_id,
       CASE
         WHEN status = 'REQUEST_DOCUMENT' AND contains(note, 'PLATFORM') THEN 'PLATFORM PROCESS'
         WHEN contains(status, 'REJECT') THEN '5.REJECTED'
         WHEN status = 'REQUEST_DOCUMENT' AND contains(note, 'INSURER') THEN 'INSURANCE PROCESS'
         WHEN status = 'INITIATED' THEN '1.INITIATED'
         WHEN status = 'INSURANCE_APPROVED' THEN '3.INSURER APPROVED'
         WHEN status = 'PLATFORM_APPROVED' THEN '2.PLATFORM VERIFIED'
         WHEN status = 'PAID' THEN '4.PAID'
         ELSE status
       END AS stage
FROM claim_histories
