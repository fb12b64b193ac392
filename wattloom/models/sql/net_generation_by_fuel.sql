SELECT a.code AS bidding_zone_code, a.name AS bidding_zone, psr_type, f.meaning AS fuel, for_date,
       sum(if(flow_type = 'generation', g.generation_mw, 0 - g.generation_mw)) AS generation_mw
FROM (
    SELECT *
    FROM fuel_generation
    QUALIFY row_number() OVER (
        PARTITION BY for_date, bidding_zone, psr_type, flow_type ORDER BY batch_id DESC, row_no) = 1
) g
JOIN areas a ON a.code = g.bidding_zone
JOIN first_code_entries f ON f.list_name = 'psr_type' AND f.code = g.psr_type
GROUP BY a.code, a.name, psr_type, f.meaning, for_date
