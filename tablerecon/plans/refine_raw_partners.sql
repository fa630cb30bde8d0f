-- The partner load refined from its config: typed columns, partner key, errors, validity.
WITH r AS (
    SELECT load_seq,
           NULLIF(regexp_replace(upper(partner_code), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS partner_code,
           NULLIF(regexp_replace(upper(country), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS country,
           NULLIF(regexp_replace(regexp_replace(tax_id, '[^A-Za-z0-9]', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS tax_id,
           NULLIF(regexp_replace(regexp_replace(regexp_replace(legal_name, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS legal_name,
           CASE WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'eur' THEN regexp_replace(regexp_replace(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?') THEN CAST(replace(regexp_replace(CASE WHEN regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'eur' THEN regexp_replace(regexp_replace(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS credit_limit,
           CASE WHEN lower(regexp_replace(is_active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('si', 'sí', 's', 'yes', 'y', 'true', '1') THEN TRUE WHEN lower(regexp_replace(is_active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('no', 'n', 'false', '0') THEN FALSE END AS is_active,
           list_filter(list_transform(string_split(regexp_replace(segments, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), ';'), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') AS segments,
           NULLIF(regexp_replace(lower(email), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS email,
           (FALSE) OR (FALSE) AS f_partner_code,
           (FALSE) OR (FALSE) AS f_country,
           (FALSE) OR (FALSE) AS f_tax_id,
           (FALSE) OR (FALSE) AS f_legal_name,
           (coalesce(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) <> '' AND lower(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) <> 'eur', FALSE)) OR (coalesce(regexp_replace(CASE WHEN regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'eur' THEN regexp_replace(regexp_replace(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(CASE WHEN regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'eur' THEN regexp_replace(regexp_replace(regexp_replace(credit_limit, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?'), FALSE)) AS f_credit_limit,
           (FALSE) OR (coalesce(lower(regexp_replace(is_active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) <> '' AND lower(regexp_replace(is_active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) NOT IN ('si', 'sí', 's', 'yes', 'y', 'true', '1', 'no', 'n', 'false', '0'), FALSE)) AS f_is_active,
           (FALSE) OR (FALSE) AS f_segments,
           (FALSE) OR (FALSE) AS f_email
    FROM raw_partners
),
k AS (SELECT *, partner_code || '-' || country AS human_key FROM r),
e AS (
    SELECT *, list_sort(list_distinct(list_filter([CASE WHEN f_partner_code THEN 'partner_code' END, CASE WHEN f_country THEN 'country' END, CASE WHEN f_tax_id THEN 'tax_id' END, CASE WHEN f_legal_name THEN 'legal_name' END, CASE WHEN f_credit_limit THEN 'credit_limit' END, CASE WHEN f_is_active THEN 'is_active' END, CASE WHEN f_segments THEN 'segments' END, CASE WHEN f_email THEN 'email' END, CASE WHEN tax_id IS NULL THEN 'tax_id' END, CASE WHEN human_key IS NULL THEN 'human_key' END], lambda x: x IS NOT NULL))) AS errors
    FROM k
)
SELECT load_seq, human_key, partner_code, country, tax_id, legal_name, credit_limit, is_active, segments, email, errors, len(errors) = 0 AS is_valid
FROM e
