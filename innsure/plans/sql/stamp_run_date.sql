-- Every claims row with the run date as a DATE.
SELECT *, DATE '2024-06-30' AS sent_time
FROM claims
