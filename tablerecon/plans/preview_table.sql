-- The ten bank lines with the smallest line id, tagged with origin and place.
SELECT *, {'schema': 'finanzas', 'tableName': 'bank_lines',
           'rowIndex': CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER),
           'rowCount': CAST(count(*) OVER () AS INTEGER)} AS _watcher
FROM (SELECT * FROM bank_lines ORDER BY line_id LIMIT 10)
