SELECT records.domain, if(line_class = 'request', country, NULL) AS country,
       sum(records.bytes)::BIGINT AS bytes_out, count(*) AS request_count
FROM usage_records records JOIN logged_lines USING (file_name, line_no)
WHERE records.in_month
GROUP BY ALL
