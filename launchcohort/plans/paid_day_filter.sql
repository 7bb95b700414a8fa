-- Stored ad-days with positive spend.
SELECT ad_id, date_start, spend, purchases, revenue FROM ad_daily WHERE spend > 0
