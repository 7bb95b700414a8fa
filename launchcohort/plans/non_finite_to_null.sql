-- Snapshot ROAS with non-finite values as null.
SELECT cohort_week, week_offset, ad_id,
       CASE WHEN isfinite(roas) THEN roas END AS roas_clean,
       coalesce(isfinite(roas), false) AS finite_before
FROM ad_week_snapshots
