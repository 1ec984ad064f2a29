WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), last_attempts AS (
    SELECT api_id, ok, attempt,
           coalesce(max_retries, 5) AS allowed_retries,
           epoch_us(ts) - epoch_us(min(ts) OVER whole_call) AS elapsed,
           count(*) FILTER (attempt > 0) OVER whole_call AS repeats
    FROM log
    LEFT JOIN api_configs USING (api_id)
    WINDOW whole_call AS (PARTITION BY api_id, call_id)
    QUALIFY row_number() OVER (whole_call ORDER BY attempt DESC, ts DESC, request_id DESC) = 1
)
SELECT api_id,
       count(*) AS calls,
       count(*) FILTER (ok AND attempt = 0) AS first_try,
       count(*) FILTER (ok AND attempt <> 0) AS recovered,
       count(*) FILTER (NOT ok AND attempt >= allowed_retries) AS exhausted,
       count(*) FILTER (NOT ok AND attempt < allowed_retries) AS abandoned,
       sum(repeats)::BIGINT AS retries,
       avg(elapsed) FILTER (ok AND attempt <> 0) / 1000 AS mean_recovery_ms
FROM last_attempts
GROUP BY api_id
