WITH files AS (
    SELECT 'xml' AS source, dataset, region, for_day, content != '' AS has_content FROM market_xml_files
    UNION ALL SELECT 'json', dataset, region, for_day, content != '' FROM market_json_files
    UNION ALL SELECT 'flat', dataset, region, for_day, octet_length(content) > 0 FROM market_flat_files
), missing AS (
    SELECT source, dataset, region, unnest(generate_series(min(for_day), max(for_day), INTERVAL 1 DAY))::DATE AS day
    FROM files
    GROUP BY 1, 2, 3
    EXCEPT
    SELECT source, dataset, region, for_day FROM files WHERE has_content
), holes AS (
    SELECT *, day - row_number() OVER (PARTITION BY source, dataset, region ORDER BY day)::INT AS hole FROM missing
), pieces AS (
    SELECT *, (row_number() OVER (PARTITION BY source, dataset, region, hole ORDER BY day) - 1) // 5 AS piece FROM holes
)
SELECT source, dataset, region, min(day) AS first_day, max(day) AS last_day,
       first_day::TIMESTAMP AT TIME ZONE 'Europe/Paris' AS from_utc,
       (last_day + 1)::TIMESTAMP AT TIME ZONE 'Europe/Paris' AS to_utc,
       (first_day - DATE '0001-01-01') * 864000000000 AS start_ticks
FROM pieces
GROUP BY source, dataset, region, hole, piece
