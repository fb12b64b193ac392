WITH national AS (
    SELECT psr_type, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date,
           avg(elia_rt_generation) AS elia_rt, avg(elia_da_generation) AS elia_da,
           avg(elia_rt_wind) AS elia_rt_wind, avg(elia_rt_solar) AS elia_rt_solar
    FROM elia_generation_multisource
    GROUP BY 1, 2
), offers AS (
    SELECT bidding_zone, psr_type, for_date, generation_mw AS entsoe, elia_rt, elia_da, elia_rt_wind, elia_rt_solar,
           MAP {'entsoe': entsoe, 'elia_rt': elia_rt, 'elia_da': elia_da,
                'elia_rt_wind': elia_rt_wind, 'elia_rt_solar': elia_rt_solar} AS offered,
           CASE
               WHEN psr_type IN ('B01', 'B11', 'B17') THEN ['entsoe']
               WHEN psr_type IN ('B04', 'B10', 'B14') THEN ['entsoe', 'elia_rt', 'elia_da']
               WHEN psr_type IN ('B06', 'B20') THEN ['entsoe', 'elia_rt']
               WHEN psr_type = 'B16' THEN ['entsoe', 'elia_rt_solar']
               WHEN psr_type = 'B18' THEN ['entsoe', 'elia_rt_wind', 'elia_rt']
               WHEN psr_type = 'B19' THEN ['entsoe', 'elia_rt_wind']
           END AS candidates
    FROM net_generation_by_fuel
    LEFT JOIN national USING (psr_type, for_date)
    WHERE bidding_zone = 'BE'
)
SELECT * EXCLUDE (offered, candidates, chosen), offered[chosen] AS generation_mw, chosen AS generation_source
FROM (SELECT *, coalesce([c FOR c IN candidates IF offered[c] IS NOT NULL][1], candidates[-1]) AS chosen FROM offers)
