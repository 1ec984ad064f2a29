SELECT connector_id,
       row_number() OVER (PARTITION BY connector_id ORDER BY max(ts), api_id, request_url)::INT
           AS eviction_rank,
       api_id, request_url,
       count(DISTINCT request_id) AS uses,
       min(ts) AS first_used,
       max(ts) AS last_used
FROM request_log
JOIN api_configs USING (api_id)
GROUP BY connector_id, api_id, request_url
QUALIFY eviction_rank <= 250
