-- Category labels as camelCase identifiers, accents stripped.
SELECT load_seq,
       CASE WHEN category IS NULL THEN NULL ELSE (
           SELECT CASE WHEN j = '' THEN NULL WHEN regexp_matches(j, '^[0-9]') THEN '_' || j ELSE j END
           FROM (SELECT array_to_string(list_transform(
                     list_filter(regexp_split_to_array(regexp_replace(strip_accents(category), '([a-z0-9])([A-Z])', '\1 \2', 'g'), '[^A-Za-z0-9]+'), lambda w: w <> ''),
                     lambda w, i: CASE WHEN i = 1 THEN lower(w) ELSE upper(w[1]) || lower(w[2:]) END), '') AS j)
       ) END AS category_label
FROM raw_inventory
