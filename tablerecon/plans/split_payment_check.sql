-- Entries paid over two or more bank lines: summed line totals against the ledger amount, within one cent.
WITH per_ref AS (SELECT entry_ref AS entry_id, count(*) AS lines, CASE WHEN count(total) = count(*) AND min(upper(trim(currency, E' \t'))) IS NOT DISTINCT FROM max(upper(trim(currency, E' \t'))) THEN sum(total) END AS lines_total
                 FROM bank_lines WHERE entry_ref IS NOT NULL GROUP BY entry_ref HAVING count(*) >= 2),
     entries AS (SELECT DISTINCT entry_id, amount FROM ledger_entries)
SELECT e.entry_id, p.lines, e.amount, p.lines_total,
       e.amount - p.lines_total AS difference,
       abs(e.amount - p.lines_total) <= 0.01 AS within_tolerance
FROM entries e JOIN per_ref p ON e.entry_id = p.entry_id
