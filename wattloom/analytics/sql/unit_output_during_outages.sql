SELECT outage_kind, mrid, uniteic, count(value) AS readings,
       count(value) FILTER (value > availablepowerduringoutage) AS readings_above,
       avg(value) AS avg_mw, max(value) AS max_mw
FROM outage_latest_version
LEFT JOIN current_unit_generation ON psr_mrid = uniteic AND for_date >= startdatetime AND for_date < enddatetime
WHERE outagestatus = 'Active'
GROUP BY ALL
