SELECT seq, target AS table_name, column_name, number::DECIMAL(18, 2) AS bad_value
FROM (${intake.offered_values})
WHERE problem = 'range'
