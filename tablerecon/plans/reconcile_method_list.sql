-- An ordered method list: math_tolerance 1.00, then date_tolerance 86400 s, repeated.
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
       amount AS p1_a, total AS p1_b, CASE WHEN match_status = 'both' THEN abs(amount - total) <= 1.00 END AS p1_math_tolerance,
       posted_at AS p2_a, value_at AS p2_b,
       CASE WHEN match_status = 'both' THEN abs(epoch_us(posted_at) - epoch_us(value_at)) <= CAST(86400 AS BIGINT) * 1000000 END AS p2_date_tolerance,
       loaded_at AS p3_a, value_at AS p3_b,
       CASE WHEN match_status = 'both' THEN abs(epoch_us(loaded_at) - epoch_us(value_at)) <= CAST(86400 AS BIGINT) * 1000000 END AS p3_date_tolerance
FROM j
