WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), minutes AS (
    SELECT connector_id,
           date_trunc('minute', ts) AS minute_start,
           count(*) AS requests,
           sum(duration_ms) > 2000 * count(duration_ms) AS slow,
           count(*) FILTER (NOT ok) * 100 > 5 * count(*) AS failing
    FROM log
    JOIN api_configs USING (api_id)
    GROUP BY connector_id, minute_start
), breaches AS (
    SELECT *, 'LATENCY_HIGH' AS alert_type, 3 AS shortest FROM minutes WHERE slow
    UNION ALL
    SELECT *, 'ERROR_RATE_HIGH', 2 FROM minutes WHERE failing
), runs AS (
    SELECT *,
           epoch_ms(minute_start) // 60000
               - row_number() OVER (PARTITION BY connector_id, alert_type ORDER BY minute_start) AS run
    FROM breaches
)
SELECT connector_id, alert_type,
       min(minute_start) AS started_at,
       max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS minutes,
       sum(requests)::BIGINT AS requests
FROM runs
GROUP BY connector_id, alert_type, shortest, run
HAVING count(*) >= shortest
