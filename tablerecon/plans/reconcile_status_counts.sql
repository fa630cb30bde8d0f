-- Rows per match status for the four join types of ledger entries against bank lines.
WITH a AS (SELECT entry_id, TRUE AS in_a FROM ledger_entries),
     b AS (SELECT entry_ref, TRUE AS in_b FROM bank_lines),
     s AS (
         SELECT 'full' AS join_type, in_a, in_b FROM a FULL OUTER JOIN b ON a.entry_id = b.entry_ref
         UNION ALL SELECT 'inner', in_a, in_b FROM a JOIN b ON a.entry_id = b.entry_ref
         UNION ALL SELECT 'left', in_a, in_b FROM a LEFT JOIN b ON a.entry_id = b.entry_ref
         UNION ALL SELECT 'right', in_a, in_b FROM a RIGHT JOIN b ON a.entry_id = b.entry_ref
     )
SELECT join_type,
       CASE WHEN in_a AND in_b THEN 'both' WHEN in_a THEN 'only_a' ELSE 'only_b' END AS match_status,
       count(*) AS rows
FROM s
GROUP BY ALL
