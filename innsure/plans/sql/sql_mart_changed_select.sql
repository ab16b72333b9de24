-- Policies issued before August 2024, with their booking's country and the run that loaded them.
SELECT p.id AS policy_id, p.created_at AS policy_time, p.status, b.country_id,
       CASE WHEN p.created_at >= TIMESTAMP '2024-06-01' THEN DATE '2024-07-31' ELSE DATE '2024-06-30' END AS sent_time
FROM policies p LEFT JOIN bookings b ON b.id = p.booking_id
WHERE p.created_at < TIMESTAMP '2024-08-01'
