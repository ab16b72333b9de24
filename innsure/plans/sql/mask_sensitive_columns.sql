-- Payouts with the bank account number masked.
SELECT id, claim_id, amount, CAST(NULL AS VARCHAR) AS bank_account_number, account_holder,
       created_at, updated_at
FROM claim_payment_amounts
