-- Days from 2025-12-01 to 2026-11-30 that no successful request covered.
WITH days AS (SELECT CAST(d AS DATE) AS report_date
              FROM range(DATE '2025-12-01', DATE '2026-12-01', INTERVAL 1 DAY) t(d))
SELECT d.report_date,
       (SELECT count(*) FROM fetch_runs f WHERE f.status <> 'ok' AND d.report_date BETWEEN f.since AND f."until") AS failed_attempts
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM fetch_runs f WHERE f.status = 'ok' AND d.report_date BETWEEN f.since AND f."until")
