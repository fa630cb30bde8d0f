-- Weights without the expected unit kg, read with a decimal comma.
SELECT load_seq,
       NULLIF(regexp_replace((CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS weight_text,
       CASE WHEN regexp_full_match(regexp_replace((CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?') THEN CAST(replace(regexp_replace((CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS weight,
       (coalesce(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) <> '' AND lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) <> 'kg', FALSE)) OR (coalesce(regexp_replace((CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace((CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?'), FALSE)) AS weight_error
FROM raw_inventory
