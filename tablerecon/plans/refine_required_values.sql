-- Required stock columns whose refined value is missing, by name.
SELECT load_seq,
       list_filter([CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'unit_price' END,
                    CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?') THEN CAST(replace(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END) IS NULL THEN 'weight' END], lambda x: x IS NOT NULL) AS missing_required
FROM raw_inventory
