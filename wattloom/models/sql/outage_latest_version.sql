SELECT outage_kind, mrid, version, count(DISTINCT version) OVER (PARTITION BY outage_kind, mrid) AS version_count,
       startdatetime, enddatetime, productionunitname, uniteic, technicalpmax, availablepowerduringoutage,
       outagereason, outagestatus, lastupdated
FROM outage_messages
WHERE mrid IS NOT NULL AND version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY outage_kind, mrid ORDER BY version DESC, batch_id DESC, row_no) = 1
