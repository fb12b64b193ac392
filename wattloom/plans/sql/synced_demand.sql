SELECT for_date, load_mw, mrid, business_type, object_aggregation, out_bidding_zone_mrid, quantity_measure_unit,
       curve_type
FROM zone_demand
WHERE out_bidding_zone_mrid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY for_date, out_bidding_zone_mrid
    ORDER BY loaded_at >= TIMESTAMPTZ '2024-10-28 06:00:00+00' DESC, batch_id DESC, row_no) = 1
