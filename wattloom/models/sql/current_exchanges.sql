-- The last published value of each exchange, with its zones by name.
SELECT e.*, sender.name AS bidding_zone_from, receiver.name AS bidding_zone_to
FROM border_exchanges e
LEFT JOIN areas sender ON sender.code = e.out_domain
LEFT JOIN areas receiver ON receiver.code = e.in_domain
WHERE in_domain IS NOT NULL AND out_domain IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exchange_type, for_date, in_domain, out_domain ORDER BY batch_id DESC, row_no) = 1
