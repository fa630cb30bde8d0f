-- Legacy equality of currency codes: strict and null-safe.
SELECT l.entry_id, b.line_id, l.currency AS a, b.currency AS b,
       l.currency IS NOT DISTINCT FROM b.currency AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
