-- Amounts that agree within 1.00, inclusive.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       abs(l.amount - b.total) <= 1.00 AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
