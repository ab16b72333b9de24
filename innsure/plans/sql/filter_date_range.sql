-- Policies issued on a calendar day of the reporting period, both ends included.
SELECT *
FROM policies
WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-05-01' AND DATE '2024-06-30'
