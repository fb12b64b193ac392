SELECT series, bidding_zone, hour + INTERVAL 1 HOUR AS gap_start,
       lead(hour) OVER (PARTITION BY series, bidding_zone ORDER BY hour) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 3600000000 AS missing_hours
FROM (
    SELECT 'demand' AS series, bidding_zone, time_bucket(INTERVAL 1 HOUR, for_date) AS hour
    FROM demand_by_zone
    WHERE load_mw IS NOT NULL
    UNION
    SELECT 'price', bidding_zone, time_bucket(INTERVAL 1 HOUR, for_date)
    FROM hourly_prices
    WHERE price IS NOT NULL
)
QUALIFY gap_start < gap_end
