SELECT for_date, sum(outages)::BIGINT AS outages, count(*) AS units, sum(loss) AS unavailable_mw
FROM (
    SELECT for_date, uniteic, count(*) AS outages, max(technicalpmax - availablepowerduringoutage) AS loss
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 1 HOUR, startdatetime), enddatetime, INTERVAL 1 HOUR)) AS for_date
        FROM outage_latest_version
        WHERE outagestatus = 'Active' AND uniteic IS NOT NULL AND technicalpmax > availablepowerduringoutage
    )
    WHERE for_date >= startdatetime
    GROUP BY 1, 2
)
GROUP BY 1
