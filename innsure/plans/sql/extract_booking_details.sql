-- Five booking detail fields as text; details that are not valid JSON give NULLs.
SELECT id,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.rooms.count') END AS total_people,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.rooms.passengerCount.adult') END AS total_adult,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.totalBookingPrice') END AS total_booking_price,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.category') END AS category,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.city') END AS city
FROM bookings
