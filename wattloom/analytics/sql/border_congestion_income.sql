SELECT bidding_zone_from, bidding_zone_to, sender.currency,
       date_trunc('month', f.for_date AT TIME ZONE 'UTC')::DATE AS for_month,
       count(*) AS hours, count(*) FILTER (receiver.price < sender.price) AS adverse_hours,
       sum(value) AS energy_mwh, sum(value * (receiver.price - sender.price)) AS income
FROM da_comex_netted f
JOIN hourly_prices sender ON sender.bidding_zone = bidding_zone_from AND sender.for_date = f.for_date
JOIN hourly_prices receiver ON receiver.bidding_zone = bidding_zone_to AND receiver.for_date = f.for_date
WHERE value > 0.001 AND sender.currency = receiver.currency AND receiver.price - sender.price IS NOT NULL
GROUP BY 1, 2, 3, 4
