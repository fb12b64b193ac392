SELECT bidding_zone, date_trunc('month', for_date AT TIME ZONE 'UTC')::DATE AS for_month,
       bidding_zone IN ('BE', 'FR', 'DE_LU', 'x'' OR ''1''=''1') AS listed,
       count(*) AS hours, count(*) FILTER (price < 50) AS hours_below, avg(price) AS avg_price
FROM hourly_prices
WHERE price IS NOT NULL
GROUP BY 1, 2, 3
