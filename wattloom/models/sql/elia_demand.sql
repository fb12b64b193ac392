SELECT for_date,
       max(eliagridload) FILTER (dataset = 'grid_load') AS grid_load,
       max(totalload) FILTER (dataset = 'total_load') AS total_load
FROM belgian_quarter_hours
WHERE dataset IN ('grid_load', 'total_load')
GROUP BY for_date
