SELECT source_table, file_name, count(*) FILTER (line_no <> 1) AS data_lines,
       count(fault) AS bad_lines, min(line_no) FILTER (fault IS NOT NULL) AS first_bad_line,
       count(fault) = 0 AS accepted
FROM $csv_lines LEFT JOIN $csv_records USING (source_table, line_id, file_name, line_no)
GROUP BY ALL
