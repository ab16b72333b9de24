-- Policies with their timestamps cut to the whole second.
SELECT id, number, transaction_id, code, booking_id, partner_id, insurance_partner_id, insurance_number,
       insurance_old_number, status,
       date_trunc('second', booking_date) AS booking_date,
       date_trunc('second', created_at) AS created_at,
       date_trunc('second', updated_at) AS updated_at
FROM policies
