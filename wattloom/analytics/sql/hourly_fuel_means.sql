SELECT bidding_zone, psr_type, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date, avg(generation_mw) AS mw
FROM net_generation_by_fuel
GROUP BY 1, 2, 3
