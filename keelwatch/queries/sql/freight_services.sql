SELECT * FROM movement_services WHERE service_type = 1 AND movement_id IS NOT NULL
