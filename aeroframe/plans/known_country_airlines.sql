SELECT airline_id, name, country FROM airline
WHERE country IS NOT NULL AND country <> chr(92) || 'N' AND country <> 'unknown'
