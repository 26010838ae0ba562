SELECT
    domain,
    sum(if(region = 'EMEA', bytes, 0))::BIGINT AS bytes_emea,
    sum(if(region = 'APAC', bytes, 0))::BIGINT AS bytes_apac,
    sum(if(region = 'North America', bytes, 0))::BIGINT AS bytes_north_america,
    sum(if(region = 'South America', bytes, 0))::BIGINT AS bytes_south_america,
    sum(if(region = 'Japan', bytes, 0))::BIGINT AS bytes_japan,
    sum(if(region = 'India', bytes, 0))::BIGINT AS bytes_india,
    sum(if(region = 'Australia', bytes, 0))::BIGINT AS bytes_australia,
    sum(if(region = 'None', bytes, 0))::BIGINT AS bytes_none,
    count(*) FILTER (region = 'EMEA') AS requests_emea,
    count(*) FILTER (region = 'APAC') AS requests_apac,
    count(*) FILTER (region = 'North America') AS requests_north_america,
    count(*) FILTER (region = 'South America') AS requests_south_america,
    count(*) FILTER (region = 'Japan') AS requests_japan,
    count(*) FILTER (region = 'India') AS requests_india,
    count(*) FILTER (region = 'Australia') AS requests_australia,
    count(*) FILTER (region = 'None') AS requests_none
FROM feed_requests
WHERE in_month
GROUP BY domain
