WITH ages AS (
    SELECT api_id,
           max(ts) FILTER (status_code BETWEEN 200 AND 299) AS last_success_at,
           ((SELECT epoch_us(max(ts)) FROM request_log) - epoch_us(last_success_at)) // 1000000
               AS age_seconds
    FROM api_configs
    LEFT JOIN request_log USING (api_id)
    GROUP BY api_id
)
SELECT *,
       CASE
           WHEN age_seconds IS NULL THEN 'UNKNOWN'
           WHEN age_seconds < 300 THEN 'HEALTHY'
           WHEN age_seconds < 600 THEN 'DEGRADED'
           ELSE 'UNHEALTHY'
       END AS health
FROM ages
