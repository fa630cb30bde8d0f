-- Invalid stock rows with their raw text and reasons.
WITH r AS (
    SELECT load_seq,
           NULLIF(regexp_replace(upper(site), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS site,
           NULLIF(regexp_replace(code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS code,
           CASE WHEN regexp_full_match(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?') THEN CAST(replace(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), ',', '.') AS DOUBLE) END AS weight,
           CASE WHEN lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('si', 'sí', 's', 'yes', 'y', 'true', '1') THEN TRUE WHEN lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) IN ('no', 'n', 'false', '0') THEN FALSE END AS active,
           list_filter(list_transform(string_split(tags, ','), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') AS tags,
           NULLIF(regexp_replace(regexp_replace(received_on, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS received_on,
           CASE WHEN regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS DOUBLE) END AS unit_price,
           NULLIF(regexp_replace(regexp_replace(regexp_replace(category, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS category,
           NULLIF(regexp_replace(lower(region), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS region,
           (FALSE) OR (FALSE) AS f_site,
           (FALSE) OR (FALSE) AS f_code,
           (coalesce(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) <> '' AND lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) <> 'kg', FALSE)) OR (coalesce(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(CASE WHEN regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1) = '' THEN regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') WHEN lower(regexp_extract(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '(\p{L}+)$', 1)) = 'kg' THEN regexp_replace(regexp_replace(regexp_replace(weight, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '\p{L}+$', ''), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') END, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(,[0-9]+)?'), FALSE)) AS f_weight,
           (FALSE) OR (coalesce(lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) <> '' AND lower(regexp_replace(active, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) NOT IN ('si', 'sí', 's', 'yes', 'y', 'true', '1', 'no', 'n', 'false', '0'), FALSE)) AS f_active,
           (FALSE) OR (FALSE) AS f_tags,
           (FALSE) OR (FALSE) AS f_received_on,
           (FALSE) OR (coalesce(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') <> '' AND NOT regexp_full_match(regexp_replace(unit_price, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), FALSE)) AS f_unit_price,
           (FALSE) OR (FALSE) AS f_category,
           (FALSE) OR (FALSE) AS f_region,
           loaded_at,
           site AS raw_site,
           code AS raw_code,
           weight AS raw_weight,
           active AS raw_active,
           tags AS raw_tags,
           received_on AS raw_received_on,
           unit_price AS raw_unit_price,
           category AS raw_category,
           region AS raw_region
    FROM raw_inventory
),
k AS (SELECT *, site || '-' || code AS human_key FROM r),
e AS (
    SELECT *, list_sort(list_distinct(list_filter([CASE WHEN f_site THEN 'site' END, CASE WHEN f_code THEN 'code' END, CASE WHEN f_weight THEN 'weight' END, CASE WHEN f_active THEN 'active' END, CASE WHEN f_tags THEN 'tags' END, CASE WHEN f_received_on THEN 'received_on' END, CASE WHEN f_unit_price THEN 'unit_price' END, CASE WHEN f_category THEN 'category' END, CASE WHEN f_region THEN 'region' END, CASE WHEN unit_price IS NULL THEN 'unit_price' END, CASE WHEN weight IS NULL THEN 'weight' END, CASE WHEN human_key IS NULL THEN 'human_key' END], lambda x: x IS NOT NULL))) AS errors
    FROM k
)
SELECT load_seq, loaded_at, errors, raw_site AS site, raw_code AS code, raw_weight AS weight, raw_active AS active, raw_tags AS tags, raw_received_on AS received_on, raw_unit_price AS unit_price, raw_category AS category, raw_region AS region
FROM e
WHERE len(errors) > 0
