SELECT bidding_zone, for_date, generation_mw, coalesce(weather_mw, 0) AS wind_solar_mw, demand_mw, net_import_mw,
       generation_mw + net_import_mw - demand_mw AS imbalance_mw, demand_mw - wind_solar_mw AS residual_load_mw
FROM (
    SELECT bidding_zone, for_date, sum(mw) AS generation_mw,
           sum(mw) FILTER (psr_type IN ('B16', 'B18', 'B19')) AS weather_mw
    FROM hourly_fuel_means
    GROUP BY 1, 2
)
FULL JOIN (
    SELECT bidding_zone, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date, avg(load_mw) AS demand_mw
    FROM demand_by_zone
    GROUP BY 1, 2
) USING (bidding_zone, for_date)
FULL JOIN (
    SELECT bidding_zone_from AS bidding_zone, for_date, value AS net_import_mw
    FROM net_import_position
    WHERE bidding_zone_from IS NOT NULL
) USING (bidding_zone, for_date)
