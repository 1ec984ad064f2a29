WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), marked AS (
    SELECT *, bool_or(ok) OVER (PARTITION BY api_id ORDER BY ts DESC, request_id DESC) AS recovers
    FROM log
), votes AS (
    SELECT connector_id, api_id,
           count(*) FILTER (NOT ok) * 10 < count(*)
               AND coalesce(avg(duration_ms), 0) < 5000
               AND count(*) FILTER (NOT recovers) < 5 AS well
    FROM marked
    JOIN api_configs USING (api_id)
    GROUP BY connector_id, api_id
)
SELECT connector_id,
       count(*) FILTER (well) AS healthy,
       count(*) FILTER (NOT well) AS unhealthy,
       coalesce(list(api_id ORDER BY api_id) FILTER (NOT well), []) AS unhealthy_api_ids,
       CASE
           WHEN unhealthy = 0 THEN 'HEALTHY'
           WHEN unhealthy < healthy THEN 'DEGRADED'
           ELSE 'UNHEALTHY'
       END AS verdict
FROM votes
GROUP BY connector_id
