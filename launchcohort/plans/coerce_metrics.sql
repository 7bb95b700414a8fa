-- Landed metric text parsed leniently.
WITH n AS (
    SELECT fetch_id, page_no, impressions, reach, spend, ctr,
           regexp_full_match(impressions, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_i,
           regexp_full_match(reach, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_r,
           regexp_full_match(spend, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_s,
           regexp_full_match(ctr, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok_c
    FROM insight_rows)
SELECT fetch_id, page_no, impressions AS impressions_raw, reach AS reach_raw, spend AS spend_raw, ctr AS ctr_raw,
       CASE WHEN ok_i AND isfinite(try_cast(impressions AS DOUBLE))
            THEN coalesce(try_cast(trunc(try_cast(impressions AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS impressions,
       CASE WHEN ok_r AND isfinite(try_cast(reach AS DOUBLE))
            THEN coalesce(try_cast(trunc(try_cast(reach AS DOUBLE)) AS BIGINT), 0) ELSE 0 END AS reach,
       CASE WHEN ok_s AND abs(try_cast(spend AS DOUBLE)) < 1e12
            THEN coalesce(try_cast(spend AS DECIMAL(18, 6)), 0) ELSE 0 END AS spend,
       CASE WHEN ok_c AND isfinite(try_cast(ctr AS DOUBLE)) THEN try_cast(ctr AS DOUBLE) ELSE 0.0 END AS ctr
FROM n
