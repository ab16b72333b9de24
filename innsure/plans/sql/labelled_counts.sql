-- Row count of each source table, labelled.
SELECT 'source' AS schemas, 'policies' AS tables, CAST(count(*) AS BIGINT) AS total FROM policies
UNION ALL SELECT 'source', 'bookings', count(*) FROM bookings
UNION ALL SELECT 'source', 'products_policies', count(*) FROM products_policies
UNION ALL SELECT 'source', 'covered_users', count(*) FROM covered_users
UNION ALL SELECT 'source', 'user_policies', count(*) FROM user_policies
UNION ALL SELECT 'source', 'transaction_histories', count(*) FROM transaction_histories
UNION ALL SELECT 'source', 'endorsments', count(*) FROM endorsments
UNION ALL SELECT 'source', 'claims', count(*) FROM claims
UNION ALL SELECT 'source', 'claim_histories', count(*) FROM claim_histories
UNION ALL SELECT 'source', 'claim_payment_amounts', count(*) FROM claim_payment_amounts
UNION ALL SELECT 'source', 'lookups', count(*) FROM lookups
UNION ALL SELECT 'source', 'fx_rates', count(*) FROM fx_rates
