-- records delivered on two or more rows: row count, distinct versions, first and last ingest
WITH versions AS (
    SELECT record, COUNT(*) AS n
    FROM (SELECT DISTINCT * FROM collision_reports) AS d
    GROUP BY record
)
SELECT r.record,
       COUNT(*) AS deliveries,
       MAX(v.n) AS versions,
       MIN(r.ingested_at) AS first_ingested_at,
       MAX(r.ingested_at) AS last_ingested_at
FROM collision_reports AS r
JOIN versions AS v ON v.record = r.record
GROUP BY r.record
HAVING COUNT(*) >= 2
