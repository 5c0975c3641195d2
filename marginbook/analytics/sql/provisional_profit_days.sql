WITH arrived AS (
    SELECT DISTINCT tenant, load_date, feed FROM fetch_log
    WHERE http_status IN (200, 204) OR (feed = 'ads' AND http_status = 400)
),
booked AS (
    SELECT tenant, load_date, 'storage' AS feed, sum(warehouse_price) AS amount
    FROM storage_fees GROUP BY ALL
    UNION ALL
    SELECT tenant, load_date, 'ads', sum(spend) FROM {{charged_spend}} GROUP BY ALL
),
feeds AS (
    SELECT tenant, load_date, feed, arrived.feed IS NULL AS missing,
           coalesce(amount, 0)::DOUBLE AS amount,
           (SELECT sum(coalesce(b.amount, 0)) / count(*)
            FROM arrived a LEFT JOIN booked b USING (tenant, load_date, feed)
            WHERE a.tenant = d.tenant AND a.feed = d.feed
              AND d.load_date - a.load_date BETWEEN 1 AND 14) AS usual
    FROM (SELECT *, unnest(['storage', 'ads']) AS feed FROM {{loaded_days}}) d
    LEFT JOIN arrived USING (tenant, load_date, feed)
    LEFT JOIN booked USING (tenant, load_date, feed)
)
SELECT tenant, load_date, s.missing AS storage_missing, a.missing AS ads_missing,
       s.amount AS booked_storage, a.amount AS booked_ads,
       if(s.missing, s.usual, NULL) AS usual_storage, if(a.missing, a.usual, NULL) AS usual_ads
FROM feeds s JOIN feeds a USING (tenant, load_date)
WHERE s.feed = 'storage' AND a.feed = 'ads' AND (s.missing OR a.missing)
