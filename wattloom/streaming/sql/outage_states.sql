SELECT outage_kind, mrid, latest.version, version_count, latest.outagestatus, latest.enddatetime,
       (epoch_us(latest.enddatetime) - epoch_us(earliest.enddatetime)) // 1000000 AS end_shift_seconds
FROM outage_latest_version latest
JOIN (
    SELECT *
    FROM outage_messages
    WHERE version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY outage_kind, mrid ORDER BY version, batch_id DESC, row_no) = 1
) earliest USING (outage_kind, mrid)
