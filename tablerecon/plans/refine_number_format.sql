-- Unit price and quantity as decimal-point numbers, with failures flagged.
SELECT load_seq,
       CASE WHEN regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS DOUBLE) END AS unit_price,
       (FALSE) OR (coalesce(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE)) AS unit_price_error,
       CASE WHEN regexp_full_match(regexp_replace(qty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(qty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS DOUBLE) END AS qty,
       coalesce(regexp_replace(qty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(qty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE) AS qty_error
FROM raw_inventory
