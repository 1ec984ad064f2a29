WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
)
SELECT CASE WHEN grouping(api_id) = 1 THEN 'all' ELSE 'api' END AS scope,
       api_id,
       count(*) AS requests,
       count(*) FILTER (ok) AS successes,
       count(*) FILTER (NOT ok) AS failures,
       coalesce(100.0::DOUBLE * count(*) FILTER (ok) / nullif(count(*), 0), 0) AS success_pct,
       coalesce(avg(duration_ms), 0) AS mean_ms,
       coalesce(min(duration_ms), 0) AS min_ms,
       coalesce(max(duration_ms), 0) AS max_ms
FROM log
GROUP BY ROLLUP (api_id)
