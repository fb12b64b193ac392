SELECT for_date, measured AS generation, monitoredcapacity AS capacity, loadfactor
FROM belgian_quarter_hours
WHERE dataset = 'solar_generation_hist' AND region = 'Belgium'
