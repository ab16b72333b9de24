-- Endorsements with placeholder texts in the time column turned into NULL.
SELECT id, partner_transaction_id, endorsment_type,
       CASE WHEN endorsment_time IN ('None', 'nan', 'NaT') THEN NULL ELSE endorsment_time END AS endorsment_time,
       payload, updated_at
FROM endorsments
