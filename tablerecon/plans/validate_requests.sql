-- Checks of each stored request: columns exist, methods are known, one method per pair.
WITH t AS (
    SELECT *, regexp_replace(columns_a, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS ta, regexp_replace(columns_b, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS tb, regexp_replace(methods, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g') AS tm
    FROM recon_requests
),
p AS (
    SELECT *, CASE WHEN ta IS NULL THEN NULL
            WHEN starts_with(ta, '[') AND json_valid(ta) AND json_type(ta) = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(ta, '$[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            WHEN starts_with(ta, '{') AND json_valid(ta) AND json_type(ta, '$.columns') = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(ta, '$.columns[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            ELSE list_filter(list_transform(string_split(ta, ','), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') END AS list_a,
              CASE WHEN tb IS NULL THEN NULL
            WHEN starts_with(tb, '[') AND json_valid(tb) AND json_type(tb) = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(tb, '$[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            WHEN starts_with(tb, '{') AND json_valid(tb) AND json_type(tb, '$.columns') = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(tb, '$.columns[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            ELSE list_filter(list_transform(string_split(tb, ','), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') END AS list_b,
              CASE WHEN tm IS NULL THEN NULL
            WHEN starts_with(tm, '[') AND json_valid(tm) AND json_type(tm) = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(tm, '$[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            WHEN starts_with(tm, '{') AND json_valid(tm) AND json_type(tm, '$.columns') = 'ARRAY'
                THEN list_filter(list_transform(list_transform(json_extract_string(tm, '$.columns[*]'), lambda v: coalesce(v, 'null')), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '')
            ELSE list_filter(list_transform(string_split(tm, ','), lambda e: regexp_replace(e, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')), lambda e: e <> '') END AS method_list
    FROM t
),
names AS (SELECT table_name, list(column_name) AS cols FROM information_schema.columns GROUP BY table_name),
c AS (
    SELECT p.request_id,
           CAST(least(len(coalesce(list_a, [])), len(coalesce(list_b, []))) AS INTEGER) AS pairs,
           coalesce(na.cols IS NOT NULL AND nb.cols IS NOT NULL
                    AND list_contains(na.cols, key_a) AND list_contains(nb.cols, key_b)
                    AND len(list_filter(coalesce(list_a, []), lambda x: NOT list_contains(na.cols, x))) = 0
                    AND len(list_filter(coalesce(list_b, []), lambda y: NOT list_contains(nb.cols, y))) = 0, FALSE) AS columns_exist,
           coalesce(len(list_filter(method_list, lambda m: NOT list_contains(['DIFERENCIA', 'IGUALDAD', 'math_add', 'math_sub', 'math_diff_abs', 'math_diff_pct', 'math_tolerance', 'math_ratio', 'strict_equal', 'normalized_equal', 'fuzzy_levenshtein', 'fuzzy_jaro_winkler', 'contains_check', 'regex_match', 'date_diff_seconds', 'date_diff_days', 'date_equal', 'date_tolerance', 'array_intersection', 'array_difference', 'array_jaccard', 'null_check', 'boolean_logic'], m))) = 0, FALSE) AS methods_known,
           len(coalesce(method_list, [])) AS n_methods
    FROM p
    LEFT JOIN names na ON na.table_name = p.table_a
    LEFT JOIN names nb ON nb.table_name = p.table_b
)
SELECT request_id, pairs, columns_exist, methods_known,
       n_methods = pairs AND pairs > 0 AS arity_ok,
       columns_exist AND methods_known AND n_methods = pairs AND pairs > 0 AS valid
FROM c
