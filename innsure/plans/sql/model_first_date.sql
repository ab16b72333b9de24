-- Earliest issue day of the live-policy model.
SELECT min(CAST(created_at AS DATE)) AS first_date FROM policies
WHERE transaction_id IS NOT NULL AND NOT contains(transaction_id, 'TEST')
  AND NOT contains(transaction_id, 'TES') AND NOT contains(transaction_id, 'PARTNER-RELEASE')
