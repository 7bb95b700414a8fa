-- Landed rows per 30-day window from 2025-12-01 to 2026-11-30.
WITH w AS (SELECT CAST(DATE '2025-12-01' + INTERVAL (i * 30) DAY AS DATE) AS window_start,
                  least(CAST(DATE '2025-12-01' + INTERVAL (i * 30 + 29) DAY AS DATE), DATE '2026-11-30') AS window_end
           FROM range(0, 13) t(i)
           WHERE DATE '2025-12-01' + INTERVAL (i * 30) DAY <= DATE '2026-11-30'),
d AS (SELECT try_strptime(date_start, '%Y-%m-%d')::DATE AS day FROM insight_rows
      WHERE regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT w.window_start, w.window_end, count(d.day) AS rows
FROM w LEFT JOIN d ON d.day BETWEEN w.window_start AND w.window_end
GROUP BY ALL
