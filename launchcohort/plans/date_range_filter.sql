-- Snapshot rows of cohorts from 2026-03-02 on.
SELECT * FROM ad_week_snapshots WHERE cohort_week >= DATE '2026-03-02'
