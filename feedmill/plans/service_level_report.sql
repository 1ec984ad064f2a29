WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), days AS (
    SELECT api_id,
           make_timestamp(epoch_us(ts))::DATE AS report_date,
           count(*) AS requests,
           count(*) FILTER (NOT ok) AS failures,
           count(DISTINCT call_id) AS calls,
           count(DISTINCT call_id) FILTER (ok) AS served,
           (list(duration_ms ORDER BY duration_ms) FILTER (duration_ms IS NOT NULL))[
               (count(duration_ms) * 95 + 99) // 100
           ] AS p95_ms
    FROM log
    GROUP BY api_id, report_date
)
SELECT api_id, report_date, requests,
       100.0::DOUBLE * failures / requests AS error_pct,
       100.0::DOUBLE * served / calls AS availability_pct,
       p95_ms,
       if(served * 1000 < calls * 999, ['AVAILABILITY'], [])
           || if(failures * 1000 >= requests, ['ERROR_RATE'], [])
           || if(p95_ms >= 5000, ['LATENCY'], []) AS missed_targets
FROM days
