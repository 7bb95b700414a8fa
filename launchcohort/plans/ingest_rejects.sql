-- Landed rows failing the key rules, with the reason.
SELECT CASE WHEN ad_id IS NULL OR ad_id = '' THEN 'missing_ad_id' ELSE 'bad_date' END AS reason,
       fetch_id, page_no, fetched_at, date_start, date_stop, ad_id, ad_name, adset_id, adset_name,
       campaign_id, campaign_name, impressions, reach, spend, ctr, actions, action_values
FROM insight_rows
WHERE ad_id IS NULL OR ad_id = ''
   OR NOT coalesce(regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR try_strptime(date_start, '%Y-%m-%d') IS NULL
