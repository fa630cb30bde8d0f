-- Partner columns after their cleaning rule and text format.
SELECT load_seq,
       NULLIF(regexp_replace(upper(partner_code), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS partner_code,
       NULLIF(regexp_replace(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS tax_id,
       NULLIF(regexp_replace(regexp_replace(regexp_replace(legal_name, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS legal_name,
       NULLIF(regexp_replace(lower(email), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS email
FROM raw_partners
