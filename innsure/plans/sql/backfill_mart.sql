-- Live policies issued from the first day through the run date.
SELECT * FROM policies
WHERE transaction_id IS NOT NULL AND NOT contains(transaction_id, 'TEST')
  AND NOT contains(transaction_id, 'TES') AND NOT contains(transaction_id, 'PARTNER-RELEASE')
  AND created_at < TIMESTAMP '2024-07-01 00:00:00'
