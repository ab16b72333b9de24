-- Policies that are not test traffic: transaction id set and free of every marker.
SELECT *
FROM policies
WHERE transaction_id IS NOT NULL
  AND NOT contains(transaction_id, 'TEST')
  AND NOT contains(transaction_id, 'TES')
  AND NOT contains(transaction_id, 'PARTNER-RELEASE')
