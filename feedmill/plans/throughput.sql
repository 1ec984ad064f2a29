WITH minutes AS (
    SELECT api_id,
           date_trunc('minute', ts) AS minute_start,
           count(*) AS requests,
           coalesce(sum(record_count), 0)::BIGINT AS records,
           coalesce(sum(response_bytes), 0)::BIGINT AS bytes
    FROM (SELECT DISTINCT * FROM request_log)
    GROUP BY api_id, minute_start
)
SELECT *,
       requests / 60 AS requests_per_second,
       records / 60 AS records_per_second,
       bytes / 60 AS bytes_per_second
FROM minutes
