SELECT
    file_name, is_log_file, count(*) AS line_count,
    count(*) FILTER (line_class = 'directive') AS directives,
    count(*) FILTER (line_class = 'blank_line') AS blank_lines,
    count(*) FILTER (line_class = 'bad_timestamp') AS bad_timestamps,
    count(*) FILTER (NOT in_month) AS outside_period,
    count(*) FILTER (in_month AND line_class = 'short_row') AS short_rows,
    count(*) FILTER (in_month AND line_class = 'no_domain') AS no_domains,
    count(*) FILTER (in_month AND line_class = 'bad_bytes') AS bad_bytes,
    count(*) FILTER (in_month AND line_class = 'request') AS requests,
    min(line_no) FILTER (line_class IN ('blank_line', 'bad_timestamp')
                         OR (in_month AND line_class = 'bad_bytes')) AS first_fatal_line_no
FROM classified_lines
GROUP BY ALL
