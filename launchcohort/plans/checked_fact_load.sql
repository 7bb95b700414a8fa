-- What a load does with each landed report: the latest usable one of each ad-day is stored.
WITH landed AS ({landed_reports}),
judged AS (
    SELECT *, CASE WHEN ad_id IS NULL OR ad_id = '' THEN 'missing_ad_id'
                   WHEN NOT coalesce(regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(date_start, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END AS fault
    FROM landed)
SELECT fetch_id, page_no, fetched_at, ad_id, date_start,
       coalesce(fault, CASE WHEN row_number() OVER (PARTITION BY fault, ad_id, date_start
                                                    ORDER BY fetched_at DESC, fetch_id DESC, page_no DESC) = 1
                            THEN 'stored' ELSE 'superseded' END) AS outcome
FROM judged
