-- Matched, mismatched (beyond 1.00 or missing) and unmatched ledger rows per account.
WITH a AS (SELECT entry_id, account_code, posted_at, loaded_at, amount, currency AS currency_a, counterparty,
                  reference, tags AS tags_a, approved, TRUE AS in_a FROM ledger_entries),
     b AS (SELECT line_id, entry_ref, value_at, total, currency AS currency_b, payee, narrative, tags AS tags_b,
                  cleared, TRUE AS in_b FROM bank_lines),
     j AS (
         SELECT *, CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'only_a' ELSE 'only_b' END AS match_status,
                coalesce(entry_id, entry_ref) AS join_key
         FROM a FULL OUTER JOIN b ON a.entry_id = b.entry_ref
     )
SELECT account_code,
       count(*) FILTER (WHERE match_status = 'both') AS matched_rows,
       count(*) FILTER (WHERE match_status = 'both' AND (amount IS NULL OR total IS NULL OR abs(amount - total) > 1.00)) AS mismatched_rows,
       count(*) FILTER (WHERE match_status = 'only_a') AS unmatched_rows
FROM j
WHERE in_a
GROUP BY account_code
