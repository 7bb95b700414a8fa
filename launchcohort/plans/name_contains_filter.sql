-- Stored ad-days whose campaign name contains 'testing' in any case.
SELECT ad_id, date_start, campaign_name FROM ad_daily WHERE lower(campaign_name) LIKE '%testing%'
