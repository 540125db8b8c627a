SELECT column_name, count(text) AS checked,
       count(*) FILTER (if(kind = 'amount', is_number AND amount IS NULL,
                           length(text) > try_cast(kind AS INT))) AS violations,
       max(length(text))::INT AS max_length
FROM (VALUES ('customers_csv', 3, 'gender'), ('customers_csv', 4, 'city'),
             ('customers_csv', 6, 'channel'), ('txns_csv', 4, 'amount'),
             ('txns_csv', 5, 'category'), ('txns_csv', 6, 'payment'),
             ('txns_csv', 7, 'true_segment'))
    AS bounded (source_table, field_no, column_name)
LEFT JOIN $csv_values USING (source_table, field_no)
GROUP BY column_name
