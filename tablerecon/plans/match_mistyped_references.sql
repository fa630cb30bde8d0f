WITH ids AS (
  SELECT entry_id, max(amount) AS amount FROM ledger_entries WHERE entry_id IS NOT NULL GROUP BY entry_id
), open_entries AS (
  SELECT * FROM ids WHERE entry_id NOT IN (SELECT entry_ref FROM bank_lines WHERE entry_ref IS NOT NULL)
), lines AS (
  SELECT line_id, entry_ref, total FROM bank_lines WHERE entry_ref IS NOT NULL AND entry_ref NOT IN (SELECT entry_id FROM ids)
), near AS (
  SELECT l.line_id, e.entry_id, abs(e.amount - l.total) AS apart
  FROM lines l JOIN open_entries e ON damerau_levenshtein(CAST(l.entry_ref AS VARCHAR), CAST(e.entry_id AS VARCHAR)) = 1
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY apart NULLS LAST, entry_id) AS place, count(*) OVER (PARTITION BY line_id) AS candidates
  FROM near
)
SELECT l.line_id, l.entry_ref, coalesce(r.candidates, 0) AS candidates, r.entry_id, r.apart AS amount_difference
FROM lines l LEFT JOIN ranked r ON l.line_id = r.line_id AND r.place = 1
