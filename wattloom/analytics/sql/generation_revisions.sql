SELECT bidding_zone, (for_date AT TIME ZONE 'UTC')::DATE AS for_day, count(*) AS points,
       count(*) FILTER (batches > 1) AS republished,
       count(*) FILTER (first_mw IS DISTINCT FROM last_mw) AS revised,
       max(abs(last_mw - first_mw)) AS max_abs_revision
FROM (
    SELECT for_date, bidding_zone, count(DISTINCT batch_id) AS batches,
           first(generation_mw ORDER BY batch_id, row_no) AS first_mw,
           first(generation_mw ORDER BY batch_id DESC, row_no) AS last_mw
    FROM fuel_generation
    WHERE bidding_zone IS NOT NULL AND psr_type IS NOT NULL
    GROUP BY for_date, bidding_zone, psr_type, flow_type
)
GROUP BY 1, 2
