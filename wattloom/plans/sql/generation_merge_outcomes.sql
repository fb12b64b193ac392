SELECT for_date, generation_mw, bidding_zone, unit, psr_type, doc_type, flow_type, batch_id,
       CASE WHEN NOT is_change THEN 'kept' WHEN bool_and(is_change) OVER point THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT *, loaded_at >= TIMESTAMPTZ '2024-10-28 06:00:00+00' AS is_change FROM fuel_generation)
WHERE bidding_zone IS NOT NULL AND psr_type IS NOT NULL
WINDOW point AS (PARTITION BY for_date, bidding_zone, psr_type, flow_type)
QUALIFY row_number() OVER (point ORDER BY is_change DESC, batch_id DESC, row_no) = 1
