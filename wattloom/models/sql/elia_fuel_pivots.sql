SELECT dataset, for_date, psr_type, code AS elia_fuel_code, replace(lower(code), ' ', '_') AS fuel_column,
       sum(if(s.elia_fuel_code = code, s.generation, 0)) AS generation, sum(s.generation) AS total_generation
FROM elia_fuel_staging s
JOIN (SELECT DISTINCT dataset, elia_fuel_code AS code FROM elia_fuel_staging) USING (dataset)
WHERE psr_type IS NOT NULL
GROUP BY dataset, for_date, psr_type, code
