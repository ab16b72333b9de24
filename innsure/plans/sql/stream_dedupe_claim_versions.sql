-- Distinct claim versions: one row per (id, updated_at).
SELECT DISTINCT * FROM claims
