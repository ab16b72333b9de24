-- Premium earned per month of stay, one night at a time.
WITH nights AS (
    SELECT p.insurance_partner_id, b.country_id, CAST(date_trunc('month', p.booking_date) AS DATE) AS sold_month,
           CAST(b.start_date AS DATE) + CAST(unnest(range(b.days)) AS INTEGER) AS night, pp.product_price * b.room AS gwp
    FROM products_policies pp JOIN policies p ON p.id = pp.policy_id JOIN bookings b ON b.id = p.booking_id
    WHERE NOT contains(p.transaction_id, 'TES') AND NOT contains(p.transaction_id, 'PARTNER-RELEASE')
      AND b.start_date IS NOT NULL AND b.days >= 1 AND pp.product_price * b.room IS NOT NULL
)
SELECT insurance_partner_id, country_id, sold_month, CAST(date_trunc('month', night) AS DATE) AS stay_month,
       count(*) AS nights, sum(gwp) AS earned
FROM nights
GROUP BY ALL
