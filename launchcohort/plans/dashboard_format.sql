-- Cohort label and rounded sticky-hit share per stored cohort.
SELECT cohort_week, strftime(cohort_week, '%d-%b-%y') AS label,
       round_even(count(*) FILTER (WHERE hit_cum = 1) * 1000.0 / count(*), 0) / 10 AS hit_rate
FROM ad_week_snapshots GROUP BY cohort_week
