"""Expected-result SQL (DuckDB dialect) for the publish audits, over views named like the tables.

The tests run these statements and compare their rows with the Spark queries.
"""

FRESHNESS_SLA_SQL = """
WITH b AS (SELECT min(run_date) AS lo, max(run_date) AS hi FROM ingest_runs),
d AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
      FROM b),
f AS (SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, min(published_at) AS first_published_at
      FROM publish_events WHERE version = 'v1' GROUP BY 1)
SELECT d.day, f.first_published_at,
       CASE WHEN f.first_published_at IS NULL THEN 'MISSED'
            WHEN timezone('UTC', f.first_published_at) <= CAST(d.day AS TIMESTAMP) + INTERVAL 6 HOUR THEN 'MET'
            ELSE 'LATE' END AS sla
FROM d LEFT JOIN f USING (day)"""

SLA_MONTHLY_SUMMARY_SQL = f"""
WITH s AS ({FRESHNESS_SLA_SQL})
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS days,
       count(*) FILTER (WHERE sla = 'MET') AS met, count(*) FILTER (WHERE sla = 'LATE') AS late,
       count(*) FILTER (WHERE sla = 'MISSED') AS missed,
       count(*) FILTER (WHERE sla = 'MET') / count(*) AS met_ratio
FROM s GROUP BY 1"""

PUBLISH_LATENCY_SQL = """
SELECT p.publish_id, p.run_id, p.version, r.started_at, p.published_at,
       (epoch_us(p.published_at) - epoch_us(r.started_at)) / 1e6 AS latency_seconds
FROM publish_events p JOIN ingest_runs r USING (run_id)"""

CONTRACT_VERSION_DIFF_SQL = r"""
WITH c AS (SELECT DISTINCT ON (product, version, position) * FROM contract_columns),
v AS (SELECT DISTINCT product, version, CAST(regexp_extract(version, '^v(\d+)$', 1) AS INTEGER) AS n FROM c),
p AS (SELECT * FROM (SELECT product, version AS to_version,
                            lag(version) OVER (PARTITION BY product ORDER BY n) AS from_version FROM v)
      WHERE from_version IS NOT NULL),
o AS (SELECT p.product, p.from_version, p.to_version, c.column_name, c.data_type, c.position
      FROM p JOIN c ON c.product = p.product AND c.version = p.from_version),
w AS (SELECT p.product, p.from_version, p.to_version, c.column_name, c.data_type, c.position
      FROM p JOIN c ON c.product = p.product AND c.version = p.to_version),
j AS (SELECT coalesce(o.product, w.product) AS product, coalesce(o.from_version, w.from_version) AS from_version,
             coalesce(o.to_version, w.to_version) AS to_version, coalesce(o.column_name, w.column_name) AS column_name,
             o.data_type AS old_type, w.data_type AS new_type, o.position AS old_pos, w.position AS new_pos,
             o.column_name IS NOT NULL AS has_old, w.column_name IS NOT NULL AS has_new
      FROM o FULL JOIN w ON o.product = w.product AND o.from_version = w.from_version
                        AND o.to_version = w.to_version AND o.column_name = w.column_name),
k AS (SELECT *, CASE WHEN NOT has_old THEN 'added' WHEN NOT has_new THEN 'dropped'
                     WHEN old_type IS DISTINCT FROM new_type THEN 'retyped'
                     WHEN old_pos <> new_pos THEN 'moved' END AS change FROM j)
SELECT product, from_version, to_version, column_name, change, old_type, new_type,
       change IN ('dropped', 'retyped') AS breaking
FROM k WHERE change IS NOT NULL"""
