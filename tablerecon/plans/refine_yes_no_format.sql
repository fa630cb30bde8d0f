-- The active flag from yes/no words, with failures flagged.
SELECT load_seq,
       CASE WHEN lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('si', 'sí', 's', 'yes', 'y', 'true', '1') THEN TRUE WHEN lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('no', 'n', 'false', '0') THEN FALSE END AS active,
       (FALSE) OR (coalesce(lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) <> '' AND lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) NOT IN ('si', 'sí', 's', 'yes', 'y', 'true', '1', 'no', 'n', 'false', '0'), FALSE)) AS active_error
FROM raw_inventory
