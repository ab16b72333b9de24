-- Premium per product line whose policy exists: per night, and times days in total.
SELECT pp.policy_id, pp.product_id, pp.product_price, b.room, b.days,
       pp.product_price * b.room AS gwp,
       pp.product_price * b.room * b.days AS total_gwp
FROM products_policies pp
JOIN policies p ON p.id = pp.policy_id
LEFT JOIN bookings b ON b.id = p.booking_id
