-- Rows in each replica after the first run for 2024-06-30: day tables hold that day's rows,
-- one per id; full tables hold every source row.
SELECT 'policies' AS table_name, 'day' AS load_mode,
       CAST(count(DISTINCT id) AS BIGINT) AS rows
FROM policies WHERE CAST(created_at AS DATE) = DATE '2024-06-30'
UNION ALL SELECT 'bookings', 'day', count(DISTINCT id) FROM bookings
  WHERE CAST(created_at AS DATE) = DATE '2024-06-30'
UNION ALL SELECT 'claims', 'day', count(DISTINCT id) FROM claims
  WHERE CAST(updated_at AS DATE) = DATE '2024-06-30'
UNION ALL SELECT 'claim_payment_amounts', 'day', count(DISTINCT id) FROM claim_payment_amounts
  WHERE CAST(updated_at AS DATE) = DATE '2024-06-30'
UNION ALL SELECT 'claim_histories', 'full', count(*) FROM claim_histories
UNION ALL SELECT 'covered_users', 'full', count(*) FROM covered_users
UNION ALL SELECT 'products_policies', 'full', count(*) FROM products_policies
UNION ALL SELECT 'user_policies', 'full', count(*) FROM user_policies
UNION ALL SELECT 'lookups', 'full', count(*) FROM lookups
