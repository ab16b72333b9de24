-- Every policy times its product lines times its covered users.
SELECT p.id AS policy_id, pp.product_id, pp.product_price, cu.id AS covered_user_id
FROM policies p
LEFT JOIN products_policies pp ON pp.policy_id = p.id
LEFT JOIN covered_users cu ON cu.policy_id = p.id
