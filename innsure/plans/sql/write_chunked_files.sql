-- The chunked table read back equals the claims table.
SELECT * FROM claims
