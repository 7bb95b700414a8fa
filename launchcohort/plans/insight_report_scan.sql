-- Report fields of landed rows dated 2026-11-16..2026-11-29 in campaigns containing Testing.
SELECT date_start, date_stop, ad_id, ad_name, adset_id, adset_name, campaign_id, campaign_name,
       impressions, reach, spend, ctr, actions, action_values
FROM insight_rows
WHERE regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(date_start, '%Y-%m-%d')::DATE BETWEEN DATE '2026-11-16' AND DATE '2026-11-29'
  AND lower(campaign_name) LIKE '%testing%'
