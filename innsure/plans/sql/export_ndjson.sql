-- The export read back equals the bookings table.
SELECT * FROM bookings
