WITH requests AS (
    SELECT *, region <> 'None' AND ts < TIMESTAMP '2024-03-25' AS is_training,
           if(':' IN client_ip, split(client_ip, ':')[:3], split(client_ip, '.')[:2]) AS network
    FROM feed_requests
),
networks AS (
    SELECT network, mode(region) AS guess FROM requests WHERE is_training GROUP BY network
)
SELECT record_id, region,
       coalesce(guess, (SELECT mode(region) FROM requests WHERE is_training)) AS predicted_region
FROM requests LEFT JOIN networks USING (network)
WHERE NOT is_training
