-- Partner, insurer and country names of each policy.
SELECT p.id, pa.name AS partner_name, ins.name AS insurance_name, b.country_id, c.name AS country
FROM policies p
LEFT JOIN lookups pa ON pa.kind = 'partner' AND pa.id = p.partner_id
LEFT JOIN lookups ins ON ins.kind = 'insurer' AND ins.id = p.insurance_partner_id
LEFT JOIN bookings b ON b.id = p.booking_id
LEFT JOIN lookups c ON c.kind = 'country' AND c.id = b.country_id
