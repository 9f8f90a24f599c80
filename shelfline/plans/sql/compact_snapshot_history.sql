WITH fetches AS (
    SELECT *, row_number() OVER w AS place,
           row_number() OVER w = 1 OR html IS DISTINCT FROM lag(html) OVER w AS is_change
    FROM (SELECT DISTINCT * FROM html_snapshot)
    WINDOW w AS (PARTITION BY url, state ORDER BY fetched_at, html NULLS FIRST)
), runs AS (
    SELECT *, (sum(is_change::INTEGER) OVER (PARTITION BY url, state ORDER BY place))::INTEGER AS version_no
    FROM fetches
)
SELECT url, state, version_no, html, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at, count(*) AS fetches
FROM runs GROUP BY ALL
