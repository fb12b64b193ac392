SELECT *
FROM historic_transmission
WHERE flow_type = 'da_total_comex'
