SELECT exchange_type, in_domain, out_domain, time_bucket(INTERVAL 1 HOUR, for_date) AS hour_start,
       count(value) AS points, avg(value) AS avg_value
FROM current_exchanges
GROUP BY 1, 2, 3, 4
