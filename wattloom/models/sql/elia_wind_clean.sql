SELECT for_date,
       sum(measured) FILTER (offshoreonshore = 'Offshore') AS offshore_generation,
       sum(monitoredcapacity) FILTER (offshoreonshore = 'Offshore') AS offshore_capacity,
       offshore_generation / nullif(offshore_capacity, 0) AS offshore_loadfactor,
       sum(measured) FILTER (offshoreonshore = 'Onshore') AS onshore_generation,
       sum(monitoredcapacity) FILTER (offshoreonshore = 'Onshore') AS onshore_capacity,
       onshore_generation / nullif(onshore_capacity, 0) AS onshore_loadfactor
FROM belgian_quarter_hours
WHERE dataset = 'wind_generation_hist'
GROUP BY for_date
