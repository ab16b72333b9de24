-- Net revenue per product line: a tenth of total premium.
SELECT pp.policy_id, pp.product_id,
       pp.product_price * b.room * b.days AS total_gwp,
       pp.product_price * b.room * b.days * 0.1::DOUBLE AS net_revenue
FROM products_policies pp
JOIN policies p ON p.id = pp.policy_id
LEFT JOIN bookings b ON b.id = p.booking_id
