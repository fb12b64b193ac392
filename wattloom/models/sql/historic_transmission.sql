WITH means AS (
    SELECT MAP {'da_scheduled_exchange': 'da_comex', 'da_total_scheduled_exchange': 'da_total_comex',
                'crossborder_flows': 'physical_flow'}[exchange_type] AS flow_type,
           [bidding_zone_from, bidding_zone_to] AS ends, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date,
           avg(value) AS mw
    FROM current_exchanges
    WHERE flow_type IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT flow_type, bidding_zone_from, bidding_zone_to, for_date, sum(signed) AS value
FROM (
    SELECT flow_type, unnest(ends) AS bidding_zone_from, unnest(list_reverse(ends)) AS bidding_zone_to, for_date,
           unnest([mw, 0 - mw]) AS signed
    FROM means
)
GROUP BY ALL
