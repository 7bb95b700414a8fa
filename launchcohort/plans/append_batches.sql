-- Every landed row from both landing forms, repeats kept, aligned by name.
SELECT 'rows' AS source, fetch_id, fetched_at, page_no, CAST(NULL AS INTEGER) AS element_no, ad_id, date_start, spend
FROM insight_rows
UNION ALL
SELECT 'pages', fetch_id, fetched_at, CAST(NULL AS INTEGER), CAST(element_no AS INTEGER), e.ad_id, e.date_start, e.spend
FROM (SELECT fetch_id, fetched_at, unnest(range(1, len(items) + 1)) AS element_no, unnest(items) AS e
      FROM (SELECT fetch_id, fetched_at, from_json(json_extract(body, '$.data'),
                '[{"ad_id":"VARCHAR","date_start":"VARCHAR","spend":"VARCHAR"}]') AS items
            FROM insight_pages
            WHERE http_status = 200 AND json_type(json_extract(body, '$.data')) = 'ARRAY'))
