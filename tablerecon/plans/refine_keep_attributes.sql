-- The stock load projected onto its kept columns, raw text unchanged.
SELECT load_seq, site, code, weight, active, tags, received_on, unit_price, category, region
FROM raw_inventory
