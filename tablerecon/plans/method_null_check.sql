-- Whether the amount or the total is missing.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       l.amount IS NULL OR b.total IS NULL AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
