SELECT source_table, line_id, file_name, line_no, line_text, reason
FROM $csv_verdicts
WHERE reason IS NOT NULL
