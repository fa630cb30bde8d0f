-- Ledger rows per raw account and currency, accounts ascending then currencies descending.
SELECT account_code, currency, count(*) AS row_count,
       row_number() OVER (ORDER BY account_code ASC NULLS LAST, currency DESC NULLS FIRST) AS position
FROM ledger_entries
GROUP BY account_code, currency
