SELECT a.code AS bidding_zone_code, a.name AS bidding_zone, for_date, load_mw
FROM zone_demand d
JOIN areas a ON a.code = d.out_bidding_zone_mrid
QUALIFY row_number() OVER (PARTITION BY for_date, a.code ORDER BY batch_id DESC, row_no) = 1
