-- Equality after stripping white space and lower-casing, null-safe.
SELECT l.entry_id, b.line_id, l.counterparty AS a, b.payee AS b,
       lower(regexp_replace(l.counterparty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'))
         IS NOT DISTINCT FROM lower(regexp_replace(b.payee, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
