-- The payouts replica: masked, timestamps cut to seconds.
SELECT id, claim_id, amount, CAST(NULL AS VARCHAR) AS bank_account_number, account_holder,
       date_trunc('second', created_at) AS created_at, date_trunc('second', updated_at) AS updated_at
FROM claim_payment_amounts
