SELECT date_trunc('month', usage_date)::DATE AS month_start, domain, region,
       sum(bytes_out)::BIGINT AS bytes_out, sum(request_count)::BIGINT AS request_count,
       count(*) AS days_covered
FROM daily_usage
GROUP BY ALL
