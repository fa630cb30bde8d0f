-- Ledger entries whose reconciliation state moved between two month-end cut-offs.
WITH cuts(cut, name) AS (VALUES (TIMESTAMP '2026-06-01', 'before'), (TIMESTAMP '2026-07-01', 'after')),
existing AS (SELECT DISTINCT name, cut, entry_id FROM ledger_entries, cuts WHERE loaded_at < cut AND entry_id IS NOT NULL),
state AS (
    SELECT name, entry_id, count(entry_ref) AS lines, sum(total) AS total, CASE WHEN count(entry_ref) > 0 THEN 'both' ELSE 'only_a' END AS status
    FROM existing LEFT JOIN bank_lines ON entry_ref = entry_id AND value_at < cut
    GROUP BY name, entry_id
)
SELECT entry_id, b.status AS status_before, a.status AS status_after, coalesce(b.lines, 0) AS lines_before, coalesce(a.lines, 0) AS lines_after,
       b.total AS total_before, a.total AS total_after
FROM (SELECT * FROM state WHERE name = 'before') b FULL JOIN (SELECT * FROM state WHERE name = 'after') a USING (entry_id)
WHERE b.status IS DISTINCT FROM a.status OR b.lines IS DISTINCT FROM a.lines
