SELECT 'elia_fuel_staging' AS model, count(*) AS row_count,
       min(for_date) AS first_for_date, max(for_date) AS last_for_date
FROM elia_fuel_staging
UNION ALL SELECT 'elia_renewables_staging', count(*), min(for_date), max(for_date) FROM elia_renewables_staging
UNION ALL SELECT 'elia_fuel_pivots', count(*), min(for_date), max(for_date) FROM elia_fuel_pivots
UNION ALL SELECT 'elia_wind_clean', count(*), min(for_date), max(for_date) FROM elia_wind_clean
UNION ALL SELECT 'elia_solar_clean', count(*), min(for_date), max(for_date) FROM elia_solar_clean
UNION ALL SELECT 'elia_generation_multisource', count(*), min(for_date), max(for_date) FROM elia_generation_multisource
UNION ALL SELECT 'elia_demand', count(*), min(for_date), max(for_date) FROM elia_demand
UNION ALL SELECT 'elia_border_flows', count(*), min(for_date), max(for_date) FROM elia_border_flows
UNION ALL SELECT 'be_demand_multisource', count(*), min(for_date), max(for_date) FROM be_demand_multisource
UNION ALL SELECT 'be_generation_multisource', count(*), min(for_date), max(for_date) FROM be_generation_multisource
UNION ALL SELECT 'physical_flows_netted', count(*), min(for_date), max(for_date) FROM physical_flows_netted
UNION ALL SELECT 'historic_transmission', count(*), min(for_date), max(for_date) FROM historic_transmission
UNION ALL SELECT 'prices_by_zone', count(*), min(for_date), max(for_date) FROM prices_by_zone
UNION ALL SELECT 'hourly_prices', count(*), min(for_date), max(for_date) FROM hourly_prices
UNION ALL SELECT 'demand_by_zone', count(*), min(for_date), max(for_date) FROM demand_by_zone
UNION ALL SELECT 'net_generation_by_fuel', count(*), min(for_date), max(for_date) FROM net_generation_by_fuel
UNION ALL SELECT 'interchange_multisource', count(*), min(for_date), max(for_date) FROM interchange_multisource
UNION ALL SELECT 'net_import_position', count(*), min(for_date), max(for_date) FROM net_import_position
