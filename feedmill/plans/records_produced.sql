SELECT api_id, topic,
       count(record_id) AS records,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS bytes,
       coalesce(max(strlen(payload)), 0) AS max_record_bytes,
       max(emitted_at) AS last_emitted_at
FROM (SELECT DISTINCT * FROM api_records)
FULL JOIN api_configs USING (api_id)
GROUP BY api_id, topic
