SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, included_type,
       count(*) AS responses, count(reason) AS failed, count(*) FILTER (len(results) = 0) AS empty,
       count(*) FILTER (len(results) >= 20) AS at_cap,
       coalesce(sum(len(results)), 0)::BIGINT AS elements, count(reason) / count(*) AS failure_rate
FROM {{judged_responses}}
GROUP BY 1, 2
