SELECT for_date, load_mw AS entsoe, grid_load AS elia_grid_load, total_load AS elia_total_load,
       coalesce(load_mw, total_load) AS demand, if(load_mw IS NULL, 'elia_total_load', 'entsoe') AS data_source
FROM demand_by_zone
LEFT JOIN elia_demand USING (for_date)
WHERE bidding_zone = 'BE'
