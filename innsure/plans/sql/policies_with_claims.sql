-- One row per current claim whose policy exists.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM claims)
  WHERE rn = 1
)
SELECT c.id AS claim_id, c.number AS claim_number, c.policy_id, p.number AS policy_number, c.benefit_id,
       c.created_at AS claim_created_at
FROM cur c
JOIN policies p ON p.id = c.policy_id
