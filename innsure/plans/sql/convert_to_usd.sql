-- Premium and net revenue per product line in USD, by booking country and booking-day rate.
WITH lines AS (
  SELECT pp.policy_id, pp.product_id, b.country_id, r.trx_date, r.usd, r.php, r.thb,
         pp.product_price * b.room * b.days AS x,
         pp.product_price * b.room * b.days * 0.1::DOUBLE AS nr
  FROM products_policies pp
  JOIN policies p ON p.id = pp.policy_id
  LEFT JOIN bookings b ON b.id = p.booking_id
  LEFT JOIN fx_rates r ON r.trx_date = CAST(p.booking_date AS DATE)
)
SELECT policy_id, product_id, country_id, trx_date,
       x AS gwp_local,
       CASE WHEN country_id = 96 THEN x / nullif(usd, 0)
            WHEN country_id = 217 THEN x * 0.000043::DOUBLE
            WHEN country_id = 160 THEN (x * php) / nullif(usd, 0)
            WHEN country_id = 8 THEN (x * thb) / nullif(usd, 0)
            ELSE 0.0 END AS gwp_usd,
       nr AS nett_revenue_local,
       CASE WHEN country_id = 96 THEN nr / nullif(usd, 0)
            WHEN country_id = 217 THEN nr * 0.000043::DOUBLE
            WHEN country_id = 160 THEN (nr * php) / nullif(usd, 0)
            WHEN country_id = 8 THEN (nr * thb) / nullif(usd, 0)
            ELSE 0.0 END AS nett_revenue_usd
FROM lines
