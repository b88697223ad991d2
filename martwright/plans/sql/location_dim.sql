SELECT zone_id AS location_id, zone_name, borough FROM taxi_zones
