-- Bookings whose details text is present but not valid JSON.
SELECT id, details, CAST(length(details) AS INTEGER) AS details_length
FROM bookings
WHERE details IS NOT NULL AND NOT json_valid(details)
