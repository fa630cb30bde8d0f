-- Ledger amount plus bank total per matched pair.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       l.amount + b.total AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
