SELECT seq, target AS table_name, column_name, problem
FROM (${intake.offered_values})
WHERE problem IN ('omitted', 'null')
