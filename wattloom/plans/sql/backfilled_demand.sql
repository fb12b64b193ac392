SELECT (for_date AT TIME ZONE 'UTC')::DATE AS for_day, out_bidding_zone_mrid, for_date, load_mw, batch_id
FROM zone_demand
LEFT JOIN areas ON code = out_bidding_zone_mrid
WHERE out_bidding_zone_mrid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY for_date, out_bidding_zone_mrid
    ORDER BY if(name IN ('BE', 'FR', 'DE_LU') AND for_day BETWEEN '2024-05-22' AND '2024-10-27', -batch_id, batch_id),
             row_no) = 1
