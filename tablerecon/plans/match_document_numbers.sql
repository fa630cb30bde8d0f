WITH entries AS (
  SELECT DISTINCT entry_id, lower(trim(reference, E' \t\n\r\x0b\x0c')) AS word FROM ledger_entries WHERE entry_id IS NOT NULL
), words AS (
  SELECT DISTINCT line_id, lower(unnest(regexp_split_to_array(narrative, '\s+'))) AS word FROM bank_lines
), quotes AS (
  SELECT line_id, entry_id, true AS n, false AS d FROM bank_lines JOIN (SELECT DISTINCT entry_id FROM entries) e ON entry_ref = entry_id
  UNION ALL
  SELECT line_id, entry_id, false, true FROM words JOIN entries USING (word) WHERE word <> ''
), merged AS (
  SELECT line_id, entry_id, bool_or(n) AS by_number, bool_or(d) AS by_document FROM quotes GROUP BY line_id, entry_id
)
SELECT line_id, entry_id, coalesce(by_number, false) AS by_number, coalesce(by_document, false) AS by_document,
  count(entry_id) OVER (PARTITION BY line_id) > 1 AS conflict
FROM (SELECT line_id FROM bank_lines) LEFT JOIN merged USING (line_id)
