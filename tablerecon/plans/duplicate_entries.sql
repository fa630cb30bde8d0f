-- Ledger entries delivered more than once, and their surplus copies, per account.
WITH per_entry AS (
    SELECT account_code, entry_id, count(*) AS copies
    FROM ledger_entries
    GROUP BY account_code, entry_id
)
SELECT account_code, count(*) AS repeated_entries, sum(copies - 1) AS surplus_copies
FROM per_entry
WHERE copies > 1
GROUP BY account_code
