-- Page 3 of 1000 snapshot rows under the order (cohort_week, week_offset, ad_id).
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY cohort_week, week_offset, ad_id) AS seq,
           cohort_week, week_offset, ad_id, spend, purchases, hit_cum
    FROM ad_week_snapshots)
WHERE seq BETWEEN 2001 AND 3000
