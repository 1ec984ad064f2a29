WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), marked AS (
    SELECT *, count(*) FILTER (ok) OVER so_far AS run, lead(ts) OVER so_far AS next_ts
    FROM log
    WINDOW so_far AS (PARTITION BY api_id ORDER BY ts, request_id)
)
SELECT api_id,
       first(request_id ORDER BY ts, request_id) AS first_request_id,
       count(*) AS failures,
       min(ts) AS started_at,
       max(ts) AS last_failure_at,
       last(next_ts ORDER BY ts, request_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1000000 AS recovery_seconds
FROM marked
WHERE NOT ok
GROUP BY api_id, run
