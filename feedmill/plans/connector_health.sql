WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), apis AS (
    SELECT connector_id,
           count(request_id) AS requests,
           count(*) FILTER (ok) AS successes,
           CASE
               WHEN requests = 0 THEN 'UNKNOWN'
               WHEN successes * 100 >= requests * 95 THEN 'UP'
               WHEN successes * 100 >= requests * 85 THEN 'DEGRADED'
               ELSE 'DOWN'
           END AS grade
    FROM api_configs
    LEFT JOIN log USING (api_id)
    GROUP BY connector_id, api_id
)
SELECT connector_id,
       arg_min(grade, list_position(['DOWN', 'DEGRADED', 'UP', 'UNKNOWN'], grade)) AS health,
       count(*) FILTER (grade = 'UP') AS apis_up,
       count(*) FILTER (grade = 'DEGRADED') AS apis_degraded,
       count(*) FILTER (grade = 'DOWN') AS apis_down,
       count(*) FILTER (grade = 'UNKNOWN') AS apis_unknown,
       sum(apis.requests)::BIGINT AS requests,
       coalesce(100.0::DOUBLE * sum(successes) / nullif(sum(apis.requests), 0), 0) AS success_pct
FROM apis
GROUP BY connector_id
