SELECT
    requests.country, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
    count(DISTINCT domain) AS domains, tidied.region AS suggested_region
FROM logged_requests requests
LEFT JOIN countries tidied ON tidied.country = '"' || translate(
    requests.country, 'abcdefghijklmnopqrstuvwxyz" ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') || '"'
WHERE in_month AND requests.country NOT IN (SELECT country FROM mappings)
GROUP BY ALL
