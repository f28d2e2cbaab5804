-- The typed event of every data line.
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
SELECT event_time,
       fields[2] AS event_type,
       try_cast(regexp_extract(fields[3], '^[+-]?\d+$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(fields[4], '^[+-]?\d+$') AS BIGINT) AS category_id,
       fields[5] AS category_code,
       fields[6] AS brand,
       try_cast(fields[7] AS DOUBLE) AS price,
       try_cast(regexp_extract(fields[8], '^[+-]?\d+$') AS BIGINT) AS user_id,
       fields[9] AS user_session
FROM data_lines
