-- The last published reading of each unit and instant.
SELECT for_date, value, unit, domain, psr_type, business_type, registered_resource, psr_name, psr_mrid, batch_id
FROM unit_generation
WHERE registered_resource IS NOT NULL AND psr_mrid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY for_date, registered_resource, psr_mrid ORDER BY batch_id DESC, row_no) = 1
