-- Distinct non-null tags found in exactly one of the two lists, sorted.
WITH p AS (
    SELECT l.entry_id, b.line_id, l.tags AS a, b.tags AS b,
           list_filter(l.tags, lambda x: x IS NOT NULL) AS ca,
           list_filter(b.tags, lambda y: y IS NOT NULL) AS cb
    FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
)
SELECT entry_id, line_id, a, b,
       CASE WHEN a IS NULL OR b IS NULL THEN NULL
            ELSE list_sort(list_distinct(list_concat(list_filter(ca, lambda x: NOT list_contains(cb, x)),
                                                     list_filter(cb, lambda y: NOT list_contains(ca, y))))) END AS result
FROM p
