-- The item code as text: stripped, blanks as NULL.
SELECT load_seq,
       NULLIF(regexp_replace(code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS code
FROM raw_inventory
