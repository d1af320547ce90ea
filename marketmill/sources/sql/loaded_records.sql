SELECT table_name, record_no, list(typed ORDER BY position) AS v FROM loaded_fields GROUP BY 1, 2
