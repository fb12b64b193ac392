SELECT a.code AS bidding_zone_code, a.name AS bidding_zone, resolution, currency, unit, for_date, price
FROM day_ahead_prices p
JOIN areas a ON a.code = p.bidding_zone
QUALIFY row_number() OVER (PARTITION BY for_date, a.code, resolution ORDER BY batch_id DESC, row_no) = 1
