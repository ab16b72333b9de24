-- Rows each child table contributes per live policy, and the resulting mart rows.
WITH live AS (
  SELECT * FROM policies
  WHERE transaction_id IS NOT NULL AND NOT contains(transaction_id, 'TEST')
    AND NOT contains(transaction_id, 'TES') AND NOT contains(transaction_id, 'PARTNER-RELEASE')
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partner_transaction_id, endorsment_type
                                              ORDER BY updated_at DESC NULLS FIRST, id DESC) AS rn
                 FROM endorsments) WHERE rn = 1
), counts AS (
  SELECT p.id AS policy_id,
    (SELECT count(*) FROM products_policies x WHERE x.policy_id = p.id) AS product_lines,
    (SELECT count(*) FROM covered_users x WHERE x.policy_id = p.id) AS covered,
    (SELECT count(*) FROM user_policies x WHERE x.policy_number = p.number) AS user_links,
    (SELECT count(*) FROM user_policies x WHERE CAST(x.id AS VARCHAR) = p.number) AS id_links,
    (SELECT count(*) FROM latest x WHERE x.partner_transaction_id = p.transaction_id) AS endorsements,
    (SELECT count(*) FROM transaction_histories x WHERE x.partner_transaction_id = p.transaction_id) AS payments
  FROM live p
)
SELECT policy_id, product_lines, covered, user_links, id_links, endorsements, payments,
       greatest(product_lines, 1) * greatest(id_links, 1) * greatest(endorsements, 1) * greatest(payments, 1)
         AS master_rows,
       greatest(product_lines, 1) * greatest(covered, 1) * greatest(user_links, 1) * greatest(endorsements, 1)
         * greatest(payments, 1) AS revised_rows
FROM counts
