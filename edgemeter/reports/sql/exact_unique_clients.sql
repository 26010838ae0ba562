SELECT domain, span, date_trunc(span, ts)::DATE AS span_start,
       count(*) AS request_count, count(DISTINCT client_ip) AS clients
FROM feed_requests, (VALUES ('day'), ('week'), ('month')) spans(span)
WHERE in_month AND client_ip IS NOT NULL
GROUP BY ALL
