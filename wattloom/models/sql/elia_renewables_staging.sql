SELECT dataset, for_date,
       if(is_wind, offshoreonshore, NULL) AS offshoreonshore,
       region,
       if(is_wind, gridconnectiontype, NULL) AS gridconnectiontype,
       measured,
       mostrecentforecast, mostrecentconfidence10, mostrecentconfidence90,
       dayahead11hforecast, dayahead11hconfidence10, dayahead11hconfidence90,
       dayaheadforecast, dayaheadconfidence10, dayaheadconfidence90,
       weekaheadforecast, weekaheadconfidence10, weekaheadconfidence90,
       monitoredcapacity, loadfactor,
       if(is_wind, decrementalbidid, NULL) AS decrementalbidid
FROM (SELECT *, dataset = 'wind_generation_hist' AS is_wind FROM belgian_quarter_hours)
WHERE is_wind OR dataset = 'solar_generation_hist'
