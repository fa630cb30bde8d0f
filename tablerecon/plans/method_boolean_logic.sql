-- Approval AND cleared flag in three-valued logic.
SELECT l.entry_id, b.line_id, l.approved AS a, b.cleared AS b,
       l.approved AND b.cleared AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
