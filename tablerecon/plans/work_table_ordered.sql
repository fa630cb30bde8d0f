-- Every bank line by value time newest first, then line id ascending, with its position.
SELECT *, row_number() OVER (ORDER BY value_at DESC NULLS FIRST, line_id ASC NULLS LAST) AS position
FROM bank_lines
