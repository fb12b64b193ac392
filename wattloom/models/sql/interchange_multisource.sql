SELECT bidding_zone_from, bidding_zone_to, for_date, european.value AS entsoe, belgian.value AS elia,
       coalesce(entsoe, elia) AS value, if(entsoe IS NULL, 'elia', 'entsoe') AS data_source
FROM physical_flows_netted european
FULL JOIN elia_border_flows belgian USING (bidding_zone_from, bidding_zone_to, for_date)
