-- Days a rolling refresh reloads: the later of the model's first day and run date - 60, to the run date.
WITH first AS (
  SELECT min(CAST(created_at AS DATE)) AS d FROM policies
  WHERE transaction_id IS NOT NULL AND NOT contains(transaction_id, 'TEST')
    AND NOT contains(transaction_id, 'TES') AND NOT contains(transaction_id, 'PARTNER-RELEASE')
), bounds AS (
  SELECT greatest(coalesce(d, DATE '2024-06-30'), DATE '2024-06-30' - INTERVAL 60 DAY)::DATE AS s FROM first
)
SELECT CAST(day AS DATE) AS day
FROM bounds, generate_series(bounds.s, DATE '2024-06-30', INTERVAL 1 DAY) AS t(day)
