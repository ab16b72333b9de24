-- Policies issued before July 2024, with their booking's country and amount.
SELECT p.id AS policy_id, p.created_at AS policy_time, p.status, b.country_id, b.amount
FROM policies p LEFT JOIN bookings b ON b.id = p.booking_id
WHERE p.created_at < TIMESTAMP '2024-07-01'
