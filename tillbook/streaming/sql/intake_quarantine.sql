SELECT seq, target,
       CASE
           WHEN count(column_name) = 0 THEN 'malformed'
           WHEN bool_or(problem IN ('omitted', 'null')) THEN 'required'
           WHEN bool_or(problem IN ('unreadable', 'too_long')) THEN 'type'
           WHEN bool_or(problem = 'range') THEN 'range'
           WHEN bool_or(problem = 'domain') THEN 'domain'
           WHEN bool_or(problem = 'reference') THEN 'reference'
           ELSE 'ok'
       END AS verdict
FROM intake_rows LEFT JOIN (${intake.offered_values}) USING (seq, target)
GROUP BY seq, target
