WITH files AS (
    SELECT source_table, file_name,
           regexp_replace(arg_min(line_text, line_id) FILTER (line_no = 1), '^\x{FEFF}', '') AS header,
           string_split(CASE source_table
               WHEN 'customers_csv' THEN 'customer_id,age,gender,city,signup_date,channel'
               WHEN 'txns_csv' THEN 'txn_id,customer_id,txn_date,amount,category,payment,true_segment'
               ELSE 'customer_id,app_sessions_30d,pages_viewed_30d,cart_abandons_30d,'
                    || 'wishlist_items,support_tickets,email_opens_30d,referrals_made'
           END, ',') AS declared
    FROM $csv_lines
    GROUP BY source_table, file_name
), headers AS (
    SELECT *, list_transform(
        if(header <> '' AND regexp_full_match(header || ',', '(("([^"]|"")*"|[^",\r\n]*),)+'),
           regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1), []),
        lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)) AS found
    FROM files
), named AS (
    SELECT *, unnest(list_distinct(declared || found)) AS column_name FROM headers
)
SELECT source_table, file_name, column_name,
       list_position(declared, column_name) AS declared_position,
       list_position(found, column_name) AS found_position,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN declared_position IS NULL THEN 'unexpected'
            WHEN len(list_filter(found, lambda name: name = column_name)) > 1 THEN 'repeated'
            WHEN found_position <> declared_position THEN 'moved' ELSE 'ok' END AS status
FROM named
