SELECT psr_type, source, date_trunc('month', for_date AT TIME ZONE 'UTC')::DATE AS for_month, count(*) AS hours,
       avg(mw) AS european_mw, avg(national - mw) AS bias_mw, avg(abs(national - mw)) AS mean_distance_mw
FROM hourly_fuel_means
JOIN (
    SELECT psr_type, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date,
           unnest(['elia_rt', 'elia_da', 'elia_rt_wind', 'elia_rt_solar']) AS source,
           unnest([avg(elia_rt_generation), avg(elia_da_generation), avg(elia_rt_wind), avg(elia_rt_solar)]) AS national
    FROM elia_generation_multisource
    GROUP BY 1, 2
) USING (psr_type, for_date)
WHERE bidding_zone = 'BE' AND national - mw IS NOT NULL
GROUP BY 1, 2, 3
