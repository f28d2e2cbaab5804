-- Each export's header, odd lines and period.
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
), files AS (
    SELECT file_name, count(*) FILTER (trim(line_text, ' ') = '') AS blank_lines,
           file_name IN (SELECT file_name FROM filled_lines WHERE header_ok) AS header_ok
    FROM export_lines
    GROUP BY file_name
)
SELECT file_name, files.header_ok, blank_lines,
       count(line_no) AS data_lines,
       count(*) FILTER (len(fields) < 9) AS short_lines,
       count(*) FILTER (len(fields) > 9) AS long_lines,
       count(line_no) - count(DISTINCT line_text) AS repeated_lines,
       min(event_time) AS first_time,
       max(event_time) AS last_time
FROM files LEFT JOIN data_lines USING (file_name)
GROUP BY ALL
