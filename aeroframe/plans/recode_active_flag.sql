SELECT airline_id, active,
       CASE WHEN active IS NULL THEN '' WHEN active = 'Y' THEN 'active' WHEN active = 'N' THEN 'defunct' ELSE active END AS active_label
FROM airline
