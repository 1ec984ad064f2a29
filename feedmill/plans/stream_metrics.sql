WITH log AS (
    SELECT DISTINCT *,
           coalesce(status_code BETWEEN 200 AND 299, false) AS ok,
           logged_at > ts + INTERVAL 10 MINUTES AS late
    FROM request_log
)
SELECT api_id,
       time_bucket(INTERVAL 5 MINUTES, ts) AS window_start,
       count(*) FILTER (NOT late) AS requests,
       count(*) FILTER (NOT late AND NOT ok) AS failures,
       avg(duration_ms) FILTER (NOT late) AS mean_ms,
       max(duration_ms) FILTER (NOT late) AS max_ms,
       count(*) FILTER (late) AS late_rows
FROM log
GROUP BY api_id, window_start
