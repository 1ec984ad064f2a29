WITH log AS (
    SELECT DISTINCT *, coalesce(status_code BETWEEN 200 AND 299, false) AS ok FROM request_log
), categorised AS (
    SELECT api_id, ts, ok,
           count(*) OVER (PARTITION BY api_id) AS requests,
           count(*) FILTER (NOT ok) OVER (PARTITION BY api_id) AS failures,
           CASE
               WHEN status_code IN (401, 403) THEN 'AUTHENTICATION'
               WHEN status_code = 429 THEN 'RATE_LIMIT'
               WHEN status_code BETWEEN 400 AND 499 THEN 'CLIENT_ERROR'
               WHEN status_code >= 500
                 OR error_class IN ('ConnectException', 'SocketTimeoutException', 'UnknownHostException')
                 OR regexp_matches(lower(error_message), 'connection|timeout') THEN 'TRANSIENT'
               WHEN regexp_matches(lower(error_message), 'json|parse|format') THEN 'DATA_FORMAT'
               WHEN error_class IN ('IllegalArgumentException', 'IllegalStateException')
                 OR regexp_matches(lower(error_message), 'config|invalid') THEN 'CONFIGURATION'
               ELSE 'UNKNOWN'
           END AS error_category
    FROM log
)
SELECT api_id, error_category,
       count(*) AS errors,
       max(ts) AS last_error_at,
       count(*) / requests AS error_rate,
       failures / requests AS api_error_rate
FROM categorised
WHERE NOT ok
GROUP BY api_id, error_category, requests, failures
