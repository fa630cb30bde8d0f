-- Columns of different data tables that share values, with their overlap.
WITH cells AS (
    SELECT 0 AS number, 'ledger_entries' AS table_name, name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (list_transform(tags, lambda x: coalesce(x, 'null')) AS tags) FROM ledger_entries)) UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 1 AS number, 'bank_lines' AS table_name, name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (list_transform(tags, lambda x: coalesce(x, 'null')) AS tags) FROM bank_lines)) UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 2 AS number, 'raw_inventory' AS table_name, name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_inventory) UNPIVOT (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 3 AS number, 'raw_partners' AS table_name, name, value FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_partners) UNPIVOT (value FOR name IN (COLUMNS(*)))
),
held AS (SELECT number, table_name, name, value, count(*) AS n FROM cells WHERE trim(value) <> '' GROUP BY ALL),
own AS (SELECT table_name, name, count(*) AS n, count(*) FILTER (n > 1) AS repeated FROM held GROUP BY ALL),
shared AS (
    SELECT a.table_name AS table_a, a.name AS column_a, b.table_name AS table_b, b.name AS column_b, count(*) AS shared_values
    FROM held a JOIN held b ON a.value = b.value AND a.number < b.number GROUP BY ALL
)
SELECT table_a, column_a, table_b, column_b, a.n AS distinct_a, b.n AS distinct_b, shared_values, a.repeated AS repeated_a, b.repeated AS repeated_b,
       shared_values / least(a.n, b.n) AS coverage
FROM shared JOIN own a ON a.table_name = table_a AND a.name = column_a JOIN own b ON b.table_name = table_b AND b.name = column_b
