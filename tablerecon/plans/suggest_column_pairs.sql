-- How often each ledger column agrees with each bank column on matched rows.
WITH a AS (SELECT row_number() OVER () AS row_a, * FROM ledger_entries),
b AS (SELECT row_number() OVER () AS row_b, * FROM bank_lines),
va AS (
    SELECT entry_id AS key, column_a, place_a, lower(regexp_replace(text, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS text_a FROM a, LATERAL (VALUES
        ('account_code', 0, CAST(account_code AS VARCHAR)),
        ('posted_at', 1, strftime(posted_at, '%Y-%m-%d')),
        ('loaded_at', 2, strftime(loaded_at, '%Y-%m-%d')),
        ('amount', 3, CAST(amount AS VARCHAR)),
        ('currency', 4, CAST(currency AS VARCHAR)),
        ('counterparty', 5, CAST(counterparty AS VARCHAR)),
        ('reference', 6, CAST(reference AS VARCHAR)),
        ('tags', 7, CAST(list_transform(tags, lambda x: coalesce(x, 'null')) AS VARCHAR)),
        ('approved', 8, CAST(approved AS VARCHAR)),
        ('memo', 9, CAST(memo AS VARCHAR))) v(column_a, place_a, text)
),
vb AS (
    SELECT entry_ref AS key, column_b, place_b, lower(regexp_replace(text, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS text_b FROM b, LATERAL (VALUES
        ('line_id', 0, CAST(line_id AS VARCHAR)),
        ('value_at', 1, strftime(value_at, '%Y-%m-%d')),
        ('total', 2, CAST(total AS VARCHAR)),
        ('currency', 3, CAST(currency AS VARCHAR)),
        ('payee', 4, CAST(payee AS VARCHAR)),
        ('narrative', 5, CAST(narrative AS VARCHAR)),
        ('tags', 6, CAST(list_transform(tags, lambda x: coalesce(x, 'null')) AS VARCHAR)),
        ('cleared', 7, CAST(cleared AS VARCHAR))) v(column_b, place_b, text)
),
columns_a AS (SELECT unnest(['account_code', 'posted_at', 'loaded_at', 'amount', 'currency', 'counterparty', 'reference', 'tags', 'approved', 'memo']) AS column_a),
columns_b AS (SELECT unnest(['line_id', 'value_at', 'total', 'currency', 'payee', 'narrative', 'tags', 'cleared']) AS column_b, unnest(range(8)) AS place_b),
counted AS (
    SELECT column_a, column_b, count(*) FILTER (text_a IS NOT NULL AND text_b IS NOT NULL) AS compared, count(*) FILTER (text_a = text_b) AS equal_rows
    FROM va JOIN vb USING (key) GROUP BY ALL
),
rated AS (
    SELECT column_a, column_b, place_b, coalesce(compared, 0) AS compared, coalesce(equal_rows, 0) AS equal_rows,
           CASE WHEN compared > 0 THEN equal_rows / compared END AS agreement
    FROM columns_a CROSS JOIN columns_b LEFT JOIN counted USING (column_a, column_b)
)
SELECT column_a, column_b, compared, equal_rows, agreement,
       equal_rows > 0 AND row_number() OVER (PARTITION BY column_a ORDER BY agreement DESC NULLS LAST, place_b) = 1 AS suggested
FROM rated
