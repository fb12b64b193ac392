SELECT *
FROM prices_by_zone
WHERE resolution = '60min'
