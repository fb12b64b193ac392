WITH exports AS (
    SELECT neighbour, time_bucket(INTERVAL 1 HOUR, for_date) AS for_date, avg(mw) AS mw
    FROM (
        SELECT MAP {'France': 'FR', 'Germany': 'DE_LU', 'Luxembourg': 'DE_LU', 'Netherlands': 'NL',
                    'UnitedKingdom': 'GB'}[controlarea] AS neighbour,
               for_date, sum(physicalflowatborder) AS mw
        FROM belgian_quarter_hours
        WHERE dataset = 'itc_phys_flow'
        GROUP BY 1, 2
    )
    GROUP BY 1, 2
)
SELECT unnest(['BE', neighbour]) AS bidding_zone_from, unnest([neighbour, 'BE']) AS bidding_zone_to, for_date,
       unnest([mw, 0 - mw]) AS value
FROM exports
