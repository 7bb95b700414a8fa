-- Per column of ad_daily: position, Spark type name, non-null values and rows.
SELECT column_name, position, data_type, non_null, rows FROM (
    SELECT unnest([
        {'column_name': 'ad_id', 'position': 1, 'data_type': 'string', 'non_null': count(ad_id)},
        {'column_name': 'ad_name', 'position': 2, 'data_type': 'string', 'non_null': count(ad_name)},
        {'column_name': 'adset_id', 'position': 3, 'data_type': 'string', 'non_null': count(adset_id)},
        {'column_name': 'adset_name', 'position': 4, 'data_type': 'string', 'non_null': count(adset_name)},
        {'column_name': 'campaign_id', 'position': 5, 'data_type': 'string', 'non_null': count(campaign_id)},
        {'column_name': 'campaign_name', 'position': 6, 'data_type': 'string', 'non_null': count(campaign_name)},
        {'column_name': 'date_start', 'position': 7, 'data_type': 'date', 'non_null': count(date_start)},
        {'column_name': 'impressions', 'position': 8, 'data_type': 'bigint', 'non_null': count(impressions)},
        {'column_name': 'spend', 'position': 9, 'data_type': 'decimal(18,6)', 'non_null': count(spend)},
        {'column_name': 'reach', 'position': 10, 'data_type': 'bigint', 'non_null': count(reach)},
        {'column_name': 'purchases', 'position': 11, 'data_type': 'bigint', 'non_null': count(purchases)},
        {'column_name': 'revenue', 'position': 12, 'data_type': 'decimal(18,6)', 'non_null': count(revenue)},
        {'column_name': 'raw_actions', 'position': 13, 'data_type': 'string', 'non_null': count(raw_actions)},
        {'column_name': 'raw_action_values', 'position': 14, 'data_type': 'string', 'non_null': count(raw_action_values)},
        {'column_name': 'updated_at', 'position': 15, 'data_type': 'timestamp', 'non_null': count(updated_at)},
        {'column_name': 'ctr', 'position': 16, 'data_type': 'double', 'non_null': count(ctr)}
    ], recursive := true), count(*) AS rows
    FROM ad_daily)
