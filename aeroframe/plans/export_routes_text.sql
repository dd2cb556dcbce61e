SELECT concat_ws(',', COALESCE(CAST(airline AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(airline_id AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(src_airport AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(src_airport_id AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(dest_airport AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(dest_airport_id AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(codeshare AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(stops AS VARCHAR), chr(92) || 'N'), COALESCE(CAST(equipment AS VARCHAR), chr(92) || 'N')) AS value FROM route
