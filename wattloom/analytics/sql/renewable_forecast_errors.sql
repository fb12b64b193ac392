SELECT dataset, region, horizon, date_trunc('month', for_date AT TIME ZONE 'UTC')::DATE AS for_month,
       count(*) AS points, avg(forecast - measured) AS bias, avg(abs(forecast - measured)) AS mae,
       sqrt(avg(pow(forecast - measured, 2))) AS rmse,
       avg((measured BETWEEN low AND high)::INT) FILTER (low IS NOT NULL AND high IS NOT NULL) AS band_share
FROM (
    SELECT dataset, region, for_date, measured,
           unnest(['mostrecent', 'dayahead11h', 'dayahead', 'weekahead']) AS horizon,
           unnest([mostrecentforecast, dayahead11hforecast, dayaheadforecast, weekaheadforecast]) AS forecast,
           unnest([mostrecentconfidence10, dayahead11hconfidence10, dayaheadconfidence10, weekaheadconfidence10]) AS low,
           unnest([mostrecentconfidence90, dayahead11hconfidence90, dayaheadconfidence90, weekaheadconfidence90]) AS high
    FROM elia_renewables_staging
)
WHERE measured IS NOT NULL AND forecast IS NOT NULL
GROUP BY 1, 2, 3, 4
