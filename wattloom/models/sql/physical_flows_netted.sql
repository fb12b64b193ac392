SELECT *
FROM historic_transmission
WHERE flow_type = 'physical_flow'
