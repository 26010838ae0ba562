WITH agents AS (
    SELECT *, coalesce(regexp_matches(
        translate(user_agent, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        'bot|crawler|probe|fetch'), false) AS has_robot_agent
    FROM feed_requests WHERE in_month
),
marked AS (
    SELECT *, if(client_ip IS NULL, has_robot_agent,
                 bool_or(has_robot_agent) OVER (PARTITION BY client_ip)) AS is_robot
    FROM agents
)
SELECT domain, count(*) AS request_count, sum(bytes)::BIGINT AS bytes_out,
       count(*) FILTER (is_robot) AS robot_requests,
       sum(if(is_robot, bytes, 0))::BIGINT AS robot_bytes,
       count(DISTINCT client_ip) FILTER (is_robot) AS robot_clients
FROM marked
GROUP BY domain
