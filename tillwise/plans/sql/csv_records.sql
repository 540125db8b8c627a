-- Every data line with its fields' readings and its own fault, if any.
WITH fields AS (
    SELECT source_table, line_id,
           list(struct_pack(text, whole, amount, day) ORDER BY field_no) AS cells,
           bool_or(text IS NOT NULL AND CASE kind
               WHEN 'bigint' THEN whole IS NULL WHEN 'int' THEN try_cast(whole AS INT) IS NULL
               WHEN 'amount' THEN amount IS NULL WHEN 'date' THEN day IS NULL END) AS unreadable,
           bool_or(length(text) > try_cast(kind AS INT)) AS too_long
    FROM $csv_values
    GROUP BY ALL
)
SELECT source_table, line_id, file_name, line_no, line_text, cells, cells[1].whole AS key_value,
       CASE WHEN cells IS NULL THEN 'malformed' WHEN unreadable THEN 'bad_value'
            WHEN too_long THEN 'too_long' WHEN key_value IS NULL THEN 'missing_key' END AS fault
FROM $csv_lines LEFT JOIN fields USING (source_table, line_id)
WHERE line_no <> 1
