SELECT psr_type, for_date,
       sum(mw) FILTER (feed = 'rt_gen_byfuel') AS elia_rt_generation,
       sum(mw) FILTER (feed = 'da_gen_byfuel') AS elia_da_generation,
       sum(mw) FILTER (feed = 'wind') AS elia_rt_wind,
       sum(mw) FILTER (feed = 'solar') AS elia_rt_solar
FROM (
    SELECT dataset AS feed, psr_type, for_date, generation AS mw FROM elia_fuel_staging WHERE psr_type IS NOT NULL
    UNION ALL SELECT 'wind', 'B18', for_date, offshore_generation FROM elia_wind_clean
    UNION ALL SELECT 'wind', 'B19', for_date, onshore_generation FROM elia_wind_clean
    UNION ALL SELECT 'solar', 'B16', for_date, generation FROM elia_solar_clean
)
GROUP BY psr_type, for_date
