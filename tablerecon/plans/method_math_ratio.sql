-- Ledger amount divided by bank total.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       CASE WHEN b.total = 0 THEN NULL ELSE CAST(l.amount AS DOUBLE) / CAST(b.total AS DOUBLE) END AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
