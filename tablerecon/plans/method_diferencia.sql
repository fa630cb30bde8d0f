-- Legacy difference over matched pairs: bank total minus ledger amount.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       b.total - l.amount AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
