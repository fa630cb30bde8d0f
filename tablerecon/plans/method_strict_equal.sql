-- Exact, null-safe equality of counterparty and payee.
SELECT l.entry_id, b.line_id, l.counterparty AS a, b.payee AS b,
       l.counterparty IS NOT DISTINCT FROM b.payee AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
