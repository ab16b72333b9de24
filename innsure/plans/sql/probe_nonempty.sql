-- Whether each source has at least one row.
SELECT 'policies' AS source_name, EXISTS (SELECT 1 FROM policies) AS has_rows
UNION ALL SELECT 'bookings', EXISTS (SELECT 1 FROM bookings)
UNION ALL SELECT 'products_policies', EXISTS (SELECT 1 FROM products_policies)
UNION ALL SELECT 'covered_users', EXISTS (SELECT 1 FROM covered_users)
UNION ALL SELECT 'user_policies', EXISTS (SELECT 1 FROM user_policies)
UNION ALL SELECT 'transaction_histories', EXISTS (SELECT 1 FROM transaction_histories)
UNION ALL SELECT 'endorsments', EXISTS (SELECT 1 FROM endorsments)
UNION ALL SELECT 'claims', EXISTS (SELECT 1 FROM claims)
UNION ALL SELECT 'claim_histories', EXISTS (SELECT 1 FROM claim_histories)
UNION ALL SELECT 'claim_payment_amounts', EXISTS (SELECT 1 FROM claim_payment_amounts)
UNION ALL SELECT 'lookups', EXISTS (SELECT 1 FROM lookups)
UNION ALL SELECT 'fx_rates', EXISTS (SELECT 1 FROM fx_rates)
UNION ALL SELECT 'policies_2030', EXISTS (SELECT 1 FROM policies WHERE booking_date >= TIMESTAMP '2030-01-01')
