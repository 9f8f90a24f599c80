SELECT to_timestamp(floor(epoch_us(fetched_at) / 3.6e9) * 3600) AS hour_start, count(*) AS fetches,
       count(DISTINCT url) AS urls, count(*) - count(status) AS no_answer,
       count(*) FILTER (status >= 400) AS http_errors,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM raw_response) GROUP BY hour_start
