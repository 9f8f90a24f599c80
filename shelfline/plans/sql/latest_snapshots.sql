SELECT url, state, fetched_at, html FROM html_snapshot
QUALIFY row_number() OVER (PARTITION BY url, state ORDER BY fetched_at DESC, html DESC NULLS LAST) = 1
