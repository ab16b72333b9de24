-- Claims as they stood at each month's end: for every month, the newest version written by then.
WITH bounds AS (
    SELECT date_trunc('month', min(updated_at)) AS first_month, date_trunc('month', max(updated_at)) AS last_month FROM claims
), months AS (
    SELECT unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS midnight FROM bounds
), stood AS (
    SELECT m.midnight, c.id, c.status, c.requested_amount
    FROM months m JOIN claims c ON c.updated_at < m.midnight
    QUALIFY row_number() OVER (PARTITION BY m.midnight, c.id ORDER BY c.updated_at DESC) = 1
), paid AS (
    SELECT m.midnight, a.claim_id, sum(a.amount) AS amount
    FROM months m JOIN claim_payment_amounts a ON a.created_at < m.midnight
    GROUP BY ALL
)
SELECT CAST(s.midnight - INTERVAL 1 DAY AS DATE) AS month_end, s.status, count(*) AS claims,
       coalesce(sum(s.requested_amount), 0) AS requested, coalesce(sum(p.amount), 0) AS paid
FROM stood s LEFT JOIN paid p ON p.midnight = s.midnight AND p.claim_id = s.id
GROUP BY ALL
