SELECT dump_id, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no, unnest(lines) AS value
FROM (SELECT dump_id,
             CASE WHEN pieces[len(pieces)] = '' THEN pieces[1:len(pieces) - 1] ELSE pieces END AS lines
      FROM (SELECT dump_id, string_split_regex(text, '\r?\n') AS pieces FROM route_dumps) p) t
