SELECT airline_id, callsign,
       CASE WHEN translate(callsign, chr(92) || 'N', 'a') = 'a' THEN 'null' ELSE translate(callsign, chr(92) || 'N', 'a') END AS callsign_clean
FROM airline
