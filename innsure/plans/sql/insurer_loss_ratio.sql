-- Settlement per insurer, country and month, each amount looked up from its policy on its own.
WITH newest AS (
    SELECT id, any_value(policy_id) AS policy_id
    FROM (SELECT id, policy_id FROM claims QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
    GROUP BY id
), per_policy AS (
    SELECT p.insurance_partner_id, b.country_id, CAST(date_trunc('month', p.booking_date) AS DATE) AS month,
           (SELECT sum(pp.product_price * b.room * b.days) FROM products_policies pp WHERE pp.policy_id = p.id) AS premium,
           (SELECT count(*) FROM newest c WHERE c.policy_id = p.id) AS claims,
           (SELECT sum(a.amount) FROM claim_payment_amounts a JOIN newest c ON c.id = a.claim_id WHERE c.policy_id = p.id) AS paid
    FROM policies p LEFT JOIN bookings b ON b.id = p.booking_id
    WHERE NOT contains(p.transaction_id, 'TES') AND NOT contains(p.transaction_id, 'PARTNER-RELEASE')
)
SELECT insurance_partner_id, country_id, month, count(*) AS policies, coalesce(sum(premium), 0) AS premium,
       CAST(sum(claims) AS BIGINT) AS claims, coalesce(sum(paid), 0) AS paid,
       CASE WHEN coalesce(sum(premium), 0) <> 0 THEN coalesce(sum(paid), 0) / sum(premium) END AS loss_ratio
FROM per_policy
GROUP BY ALL
