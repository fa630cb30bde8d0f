-- Jaccard index of the distinct non-null tags; two empty sets give 1.
WITH p AS (
    SELECT l.entry_id, b.line_id, l.tags AS a, b.tags AS b,
           list_filter(l.tags, lambda x: x IS NOT NULL) AS ca,
           list_filter(b.tags, lambda y: y IS NOT NULL) AS cb
    FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
)
SELECT entry_id, line_id, a, b,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            WHEN len(list_distinct(list_concat(ca, cb))) = 0 THEN 1.0
            ELSE CAST(len(list_distinct(list_filter(ca, lambda x: list_contains(cb, x)))) AS DOUBLE)
                 / len(list_distinct(list_concat(ca, cb))) END AS result
FROM p
