-- Claims versions extracted on the run day.
SELECT * FROM claims
WHERE updated_at >= TIMESTAMP '2024-06-30 00:00:00' AND updated_at < TIMESTAMP '2024-07-01 00:00:00'
