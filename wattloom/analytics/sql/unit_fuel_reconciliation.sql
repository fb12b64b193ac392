WITH unit_hours AS (
    SELECT domain AS bidding_zone_code, psr_type, to_timestamp(floor(epoch(for_date) / 3600) * 3600) AS hour_start,
           registered_resource, psr_mrid, avg(value) AS unit_mw
    FROM current_unit_generation
    WHERE domain IS NOT NULL AND psr_type IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), unit_totals AS (
    SELECT bidding_zone_code, psr_type, hour_start, count(*) AS n, sum(unit_mw) AS units_mw FROM unit_hours GROUP BY ALL
), fuel_hours AS (
    SELECT bidding_zone AS bidding_zone_code, psr_type,
           to_timestamp(floor(epoch(for_date) / 3600) * 3600) AS hour_start, avg(generation_mw) AS fuel_mw
    FROM (
        SELECT * FROM fuel_generation
        QUALIFY row_number() OVER (
            PARTITION BY for_date, bidding_zone, psr_type, flow_type ORDER BY batch_id DESC, row_no) = 1
    )
    WHERE flow_type = 'generation' AND generation_mw IS NOT NULL AND bidding_zone IS NOT NULL AND psr_type IS NOT NULL
    GROUP BY ALL
)
SELECT bidding_zone_code, psr_type, hour_start, coalesce(n, 0) AS units, units_mw, fuel_mw,
       fuel_mw - units_mw AS unexplained_mw
FROM unit_totals FULL JOIN fuel_hours USING (bidding_zone_code, psr_type, hour_start)
