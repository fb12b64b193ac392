SELECT bidding_zone_from, for_date, 0 - sum(value) AS value
FROM interchange_multisource
GROUP BY ALL
