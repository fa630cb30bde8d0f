-- The bank reconciliation with one text row per joined row and pair.
WITH a AS (SELECT entry_id, account_code, posted_at, loaded_at, amount, currency AS currency_a, counterparty,
                  reference, tags AS tags_a, approved, TRUE AS in_a FROM ledger_entries),
     b AS (SELECT line_id, entry_ref, value_at, total, currency AS currency_b, payee, narrative, tags AS tags_b,
                  cleared, TRUE AS in_b FROM bank_lines),
     j AS (
         SELECT *, CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'only_a' ELSE 'only_b' END AS match_status,
                coalesce(entry_id, entry_ref) AS join_key
         FROM a FULL OUTER JOIN b ON a.entry_id = b.entry_ref
     )
SELECT 'Conciliación Banco Q1' AS analysis_name, CAST(join_key AS VARCHAR) AS join_key, match_status,
       1 AS pair_index, 'AMOUNT / TOTAL' AS pair_label, 'math_sub' AS method, 'user' AS method_source,
       CAST(amount AS VARCHAR) AS value_a, CAST(total AS VARCHAR) AS value_b,
       CAST(CASE WHEN match_status = 'both' THEN amount - total END AS VARCHAR) AS result
FROM j
UNION ALL
SELECT 'Conciliación Banco Q1', CAST(join_key AS VARCHAR), match_status,
       2, 'CURRENCY / CURRENCY', 'normalized_equal', 'user',
       currency_a, currency_b,
       CAST(CASE WHEN match_status = 'both' THEN lower(regexp_replace(currency_a, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(currency_b, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) END AS VARCHAR)
FROM j
UNION ALL
SELECT 'Conciliación Banco Q1', CAST(join_key AS VARCHAR), match_status,
       3, 'POSTED_AT / VALUE_AT', 'date_diff_days', 'user',
       CAST(posted_at AS VARCHAR), CAST(value_at AS VARCHAR),
       CAST(CASE WHEN match_status = 'both' THEN CAST(posted_at AS DATE) - CAST(value_at AS DATE) END AS VARCHAR)
FROM j
