SELECT
    file_name, line_no, len(f)::INTEGER AS field_count, ts,
    f[3] AS client_ip, f[4] AS method, f[5] AS uri,
    CASE WHEN regexp_full_match(f[6], ' *[+-]?\d+ *')
         THEN try_cast(trim(f[6]) AS INTEGER) END AS status,
    bytes,
    CASE WHEN regexp_full_match(f[8], '\d+(\.\d+)?')
         THEN try_cast(f[8] AS DOUBLE) END AS time_taken,
    f[9] AS referer, f[10] AS user_agent, f[11] AS cookie, country
FROM logged_lines
WHERE line_class NOT IN ('blank_line', 'directive')
