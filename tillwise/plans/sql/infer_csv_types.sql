SELECT source_table, file_name, field_no,
       CASE WHEN count(text) = 0 THEN NULL
            WHEN kind = 'date' THEN if(count(day) = count(text), 'date', 'string')
            WHEN count(whole) = count(text) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) - count(text) AS null_values
FROM $csv_values
GROUP BY source_table, file_name, field_no, kind
