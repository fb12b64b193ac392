WITH RECURSIVE priced AS (
    SELECT * FROM hourly_prices WHERE price IS NOT NULL AND currency IS NOT NULL
), neighbours AS (
    SELECT DISTINCT unnest([a.name, b.name]) AS here, unnest([b.name, a.name]) AS there
    FROM border_exchanges
    JOIN areas a ON a.code = in_domain
    JOIN areas b ON b.code = out_domain
), reach AS (
    SELECT for_date, bidding_zone, price, currency, bidding_zone AS reached FROM priced
    UNION
    SELECT r.for_date, r.bidding_zone, r.price, r.currency, there
    FROM reach r
    JOIN neighbours ON here = reached
    JOIN priced p ON (p.bidding_zone, p.for_date, p.price, p.currency) = (there, r.for_date, r.price, r.currency)
)
SELECT for_date, bidding_zone, price, min(reached) AS region_name, count(*) AS region_size
FROM reach
GROUP BY ALL
