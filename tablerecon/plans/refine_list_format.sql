-- Comma-separated tags as lists of stripped, non-blank items.
SELECT load_seq,
       list_filter(list_transform(string_split(tags, ','), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') AS tags
FROM raw_inventory
