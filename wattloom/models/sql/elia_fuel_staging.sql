SELECT dataset, for_date, fuelcode AS elia_fuel_code, f.meaning AS psr_type,
       if(dataset = 'rt_gen_byfuel', generatedpower, dayaheadgenerationschedule) AS generation
FROM belgian_quarter_hours
LEFT JOIN first_code_entries f ON f.list_name = 'elia_fuel' AND f.code = fuelcode
WHERE dataset IN ('rt_gen_byfuel', 'da_gen_byfuel')
