-- One row per field of a well-formed data line, with the field's reading as each type.
WITH records AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS fields
    FROM $csv_lines
    WHERE line_no <> 1
), raw AS (
    SELECT source_table, line_id, file_name, line_text, unnest(kinds) AS kind,
           unnest(fields) AS field, generate_subscripts(fields, 1)::INT AS field_no
    FROM records
    WHERE len(fields) = len(kinds) AND array_to_string(fields, ',') = line_text
), texts AS (
    SELECT *, nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '') AS text,
           trim(text, ' ') AS bare
    FROM raw
)
SELECT *, if(regexp_full_match(bare, '[+-]?[0-9]+'), try_cast(bare AS BIGINT), NULL) AS whole,
       regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') AS is_number,
       if(is_number, try_cast(bare AS DECIMAL(38,2)), NULL) AS number,
       if(abs(number) < 100000000, number, NULL)::DECIMAL(10,2) AS amount,
       if(regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bare >= '0001',
          try_cast(bare AS DATE), NULL) AS day
FROM texts
