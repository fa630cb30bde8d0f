-- Every bank line with each ledger row it quotes, or alone when it quotes none.
SELECT b.line_id, b.entry_ref,
       CASE WHEN l.entry_id IS NOT NULL THEN 'both' ELSE 'only_b' END AS match_status,
       l.amount, b.total,
       CASE WHEN l.entry_id IS NOT NULL THEN l.amount - b.total END AS amount_minus_total
FROM bank_lines b LEFT JOIN ledger_entries l ON l.entry_id = b.entry_ref
