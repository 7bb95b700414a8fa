-- Every stored daily fact.
SELECT * FROM ad_daily
