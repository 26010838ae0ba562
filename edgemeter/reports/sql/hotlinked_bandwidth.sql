WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS small
),
referred AS (
    SELECT *, translate(domain, capitals, small) AS own_host,
           regexp_extract(translate(replace(referer, '"', ''), capitals, small),
                          '^https?://([^/:?#]*)', 1) AS referer_host
    FROM feed_requests, letters WHERE in_month
)
SELECT domain, referer_host, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
       count(DISTINCT client_ip) AS clients
FROM referred
WHERE referer_host <> ''
  AND regexp_replace(referer_host, '^www\.', '') <> regexp_replace(own_host, '^www\.', '')
GROUP BY ALL
