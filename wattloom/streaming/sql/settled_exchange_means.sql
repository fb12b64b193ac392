-- The hourly means if rows arrive in one delivery per month of loaded_at, behind a watermark of 24 hours.
WITH arrived AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(loaded_at))) AS delivery,
           floor(epoch(for_date) / 3600) * 3600 AS hour_second
    FROM border_exchanges
    WHERE in_domain IS NOT NULL AND out_domain IS NOT NULL
), watermarks AS (
    SELECT delivery,
           max(max(epoch(for_date))) OVER (
               ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 86400 AS before,
           max(max(epoch(for_date))) OVER () - 86400 AS at_last
    FROM arrived GROUP BY delivery
), counted AS (
    SELECT * FROM arrived JOIN watermarks USING (delivery)
    WHERE (before IS NULL OR hour_second + 3600 > before) AND hour_second + 3600 <= at_last
    QUALIFY row_number() OVER (
        PARTITION BY exchange_type, for_date, in_domain, out_domain ORDER BY batch_id DESC, row_no) = 1
)
SELECT exchange_type, in_domain, out_domain, to_timestamp(hour_second) AS hour_start,
       count(value) AS points, avg(value) AS avg_value
FROM counted GROUP BY ALL
