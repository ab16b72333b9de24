-- Each policy with the rates of its booking day, or NULL.
SELECT p.id, CAST(p.booking_date AS DATE) AS booking_day, r.usd, r.php, r.thb
FROM policies p
LEFT JOIN fx_rates r ON r.trx_date = CAST(p.booking_date AS DATE)
