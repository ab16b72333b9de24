-- Rows of the live-policy model.
SELECT CAST(count(*) AS BIGINT) AS total FROM policies
WHERE transaction_id IS NOT NULL AND NOT contains(transaction_id, 'TEST')
  AND NOT contains(transaction_id, 'TES') AND NOT contains(transaction_id, 'PARTNER-RELEASE')
