SELECT source_table, whole AS key_value, count(*) AS occurrences,
       count(DISTINCT line_text) AS distinct_lines, min(line_id) AS first_line_id
FROM $csv_values
WHERE field_no = 1
GROUP BY source_table, whole
HAVING whole IS NULL OR count(*) > 1
