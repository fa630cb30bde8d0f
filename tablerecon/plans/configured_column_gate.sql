-- Kept columns per config table and whether refinement may start.
SELECT table_name, count(*) FILTER (WHERE keep) AS configured_count, count(*) FILTER (WHERE keep) > 0 AS gate_ok
FROM ingest_config
GROUP BY table_name
