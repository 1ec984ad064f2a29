WITH polls AS (
    SELECT DISTINCT * FROM request_log
    WHERE status_code BETWEEN 200 AND 299 AND record_count IS NOT NULL
), marked AS (
    SELECT *,
           count(*) FILTER (record_count <> 0) OVER so_far AS run,
           lead(ts) OVER so_far IS NULL AS is_last
    FROM polls
    WINDOW so_far AS (PARTITION BY api_id ORDER BY ts, request_id)
)
SELECT api_id,
       first(request_id ORDER BY ts, request_id) AS first_request_id,
       count(*) AS empty_polls,
       min(ts) AS started_at,
       max(ts) AS ended_at,
       count(*) >= 3 AS idle,
       bool_or(is_last) AS ongoing
FROM marked
WHERE record_count = 0
GROUP BY api_id, run
