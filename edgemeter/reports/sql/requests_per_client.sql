SELECT client_ip, count(*) AS request_count
FROM feed_requests
WHERE in_month AND client_ip IS NOT NULL
GROUP BY client_ip
