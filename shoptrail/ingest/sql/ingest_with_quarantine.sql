-- The verdict on every data line.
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
SELECT file_name, line_no,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN len(fields) <> 9 THEN 'field_count'
            WHEN event_time IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(fields[7], '-?\d+(\.\d+)?') OR list_bool_or([
                     id IS NOT NULL AND try_cast(regexp_extract(id, '^-?\d+$') AS BIGINT) IS NULL
                     FOR id IN [fields[3], fields[4], fields[8]]]) THEN 'bad_number'
            WHEN fields[2] IN ('view', 'cart', 'purchase') THEN 'accepted'
            ELSE 'unknown_type'
       END AS verdict
FROM data_lines
