SELECT bidding_zone, currency, count(*) AS hours, min(a) AS intercept, min(b) AS slope,
       sqrt(avg(pow(price - a - b * residual_load_mw, 2))) AS rmse
FROM (
    SELECT *, max(residual_load_mw) OVER market - min(residual_load_mw) OVER market >= 1 AS varies,
           if(varies, regr_intercept(price, residual_load_mw) OVER market, NULL) AS a,
           if(varies, regr_slope(price, residual_load_mw) OVER market, NULL) AS b
    FROM hourly_prices
    JOIN zone_hourly_balance USING (bidding_zone, for_date)
    WHERE price IS NOT NULL AND currency IS NOT NULL AND residual_load_mw IS NOT NULL
    WINDOW market AS (PARTITION BY bidding_zone, currency)
)
GROUP BY 1, 2
