-- The events that each export gives.
WITH filled_lines AS (
    SELECT *,
           row_number() OVER file AS place,
           first_value(line_text) OVER file = 'event_time,event_type,product_id,category_id,'
               || 'category_code,brand,price,user_id,user_session' AS header_ok,
           [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM export_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
), data_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
                THEN timezone('UTC', try_strptime(fields[1], '%Y-%m-%d %H:%M:%S UTC'))
           END AS event_time
    FROM filled_lines
    WHERE place > 1
)
SELECT file_name,
       count(line_no) AS stored_rows,
       count(line_no) FILTER (fields[2] = 'purchase') AS purchase_rows,
       count(line_no) FILTER (event_time IS NULL) AS untimed_rows
FROM (SELECT DISTINCT file_name FROM export_lines) LEFT JOIN data_lines USING (file_name)
GROUP BY file_name
