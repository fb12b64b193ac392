SELECT f.*, physical_flow - da_total_comex AS unscheduled_mw, ntc_mw, da_comex / nullif(ntc_mw, 0) AS utilisation,
       if(sender.currency = receiver.currency, receiver.price - sender.price, NULL) AS price_spread
FROM (
    SELECT bidding_zone_from, bidding_zone_to, for_date,
           max(value) FILTER (flow_type = 'da_comex') AS da_comex,
           max(value) FILTER (flow_type = 'da_total_comex') AS da_total_comex,
           max(value) FILTER (flow_type = 'physical_flow') AS physical_flow
    FROM historic_transmission
    WHERE bidding_zone_from IS NOT NULL AND bidding_zone_to IS NOT NULL
    GROUP BY ALL
) f
LEFT JOIN (
    SELECT bidding_zone_from, bidding_zone_to, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date, avg(value) AS ntc_mw
    FROM current_exchanges
    WHERE exchange_type = 'dayahead_ntc'
    GROUP BY 1, 2, 3
) USING (bidding_zone_from, bidding_zone_to, for_date)
LEFT JOIN hourly_prices sender ON sender.bidding_zone = bidding_zone_from AND sender.for_date = f.for_date
LEFT JOIN hourly_prices receiver ON receiver.bidding_zone = bidding_zone_to AND receiver.for_date = f.for_date
