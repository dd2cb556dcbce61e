SELECT airline, airline_id, src_airport, dest_airport, equipment,
       CASE WHEN equipment IS NOT NULL THEN string_split(equipment, ' ') END AS equipment_list
FROM route
