-- Two lists zipped by position, null_check on both pairs.
WITH a AS (SELECT entry_id, account_code, posted_at, loaded_at, amount, currency AS currency_a, counterparty,
                  reference, tags AS tags_a, approved, TRUE AS in_a FROM ledger_entries),
     b AS (SELECT line_id, entry_ref, value_at, total, currency AS currency_b, payee, narrative, tags AS tags_b,
                  cleared, TRUE AS in_b FROM bank_lines),
     j AS (
         SELECT *, CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'only_a' ELSE 'only_b' END AS match_status,
                coalesce(entry_id, entry_ref) AS join_key
         FROM a FULL OUTER JOIN b ON a.entry_id = b.entry_ref
     )
SELECT join_key, match_status,
       amount AS p1_a, total AS p1_b, CASE WHEN match_status = 'both' THEN amount IS NULL OR total IS NULL END AS p1_null_check,
       currency_a AS p2_a, currency_b AS p2_b, CASE WHEN match_status = 'both' THEN currency_a IS NULL OR currency_b IS NULL END AS p2_null_check
FROM j
