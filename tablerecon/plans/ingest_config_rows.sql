-- The config of raw_inventory from its headers, overrides where stored, defaults elsewhere.
WITH h AS (
    SELECT column_name AS property FROM information_schema.columns WHERE table_name = 'raw_inventory'
),
o AS (SELECT * FROM ingest_config WHERE table_name = 'raw_inventory')
SELECT 'raw_inventory' AS table_name, h.property,
       coalesce(o.role, 'atributo') AS role,
       coalesce(o.key_order, 0) AS key_order,
       coalesce(o.input_format, 'texto') AS input_format,
       o.cleaning_rule, o.expected_unit, o.parameter,
       coalesce(o.keep, TRUE) AS keep
FROM h LEFT JOIN o ON h.property = o.property
