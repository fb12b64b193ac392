SELECT bidding_zone, psr_type, currency, date_trunc('month', for_date AT TIME ZONE 'UTC')::DATE AS for_month,
       count(*) AS hours, sum(greatest(mw, 0)) AS energy_mwh, avg(price) AS base_price,
       sum(greatest(mw, 0) * price) / nullif(energy_mwh, 0) AS capture_price
FROM hourly_fuel_means
JOIN hourly_prices USING (bidding_zone, for_date)
WHERE mw IS NOT NULL AND price IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2, 3, 4
