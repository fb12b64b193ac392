-- The last published Belgian reading of each series and instant, if it is a quarter-hour one.
SELECT *, datetime AS for_date
FROM (
    SELECT *,
           CASE
               WHEN dataset IN ('rt_gen_byfuel', 'da_gen_byfuel') THEN [fuelcode]
               WHEN dataset = 'itc_phys_flow' THEN [controlarea]
               WHEN dataset = 'wind_generation_hist' THEN [offshoreonshore, region, gridconnectiontype]
               WHEN dataset = 'solar_generation_hist' THEN [region]
               ELSE []
           END AS series
    FROM belgian_readings
    WHERE datetime IS NOT NULL AND list_count(series) = len(series)
    QUALIFY row_number() OVER (PARTITION BY dataset, datetime, series ORDER BY batch_id DESC, row_no) = 1
)
WHERE resolutioncode = 'PT15M'
