WITH settings AS (
    SELECT connector_id, revision, setting_key AS name, setting_value AS value,
           CASE WHEN regexp_full_match(setting_value, '[+-]?[0-9]+')
               THEN try_cast(setting_value AS BIGINT) END AS number
    FROM connector_settings
    WHERE setting_value IS NOT NULL
), revisions AS (
    SELECT connector_id, revision, if(value IS NULL, 1, coalesce(number, 0)) AS apis
    FROM (SELECT DISTINCT connector_id, revision FROM connector_settings)
    LEFT JOIN (FROM settings WHERE name = 'apis.num') USING (connector_id, revision)
), slots AS (
    SELECT connector_id, revision, unnest(range(1, apis + 1)) AS slot
    FROM revisions
    WHERE apis BETWEEN 1 AND 15
), needed AS (
    SELECT connector_id, revision, 'api' || slot || '.http.api.path' AS name, 'API_PATH' AS code FROM slots
    UNION ALL
    SELECT connector_id, revision, 'api' || slot || '.topics', 'API_TOPIC' FROM slots
), found AS (
    SELECT connector_id, revision, code FROM needed
    ANTI JOIN (FROM settings WHERE regexp_matches(value, '[^\x00-\x20]'))
        USING (connector_id, revision, name)
    UNION
    SELECT connector_id, revision, 'API_COUNT' FROM revisions WHERE apis NOT BETWEEN 1 AND 15
    UNION
    SELECT connector_id, revision, 'BASE_URL' FROM revisions
    ANTI JOIN (
        FROM settings
        WHERE name = 'http.api.base.url'
          AND regexp_full_match(value, 'https?://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]')
    ) USING (connector_id, revision)
    UNION
    SELECT connector_id, revision, 'TIMEOUT' FROM settings
    WHERE name IN ('http.client.connection.timeout.ms', 'http.client.read.timeout.ms',
                   'http.source.poll.interval.ms')
      AND coalesce(number, -1) NOT BETWEEN 0 AND 86400000
    UNION
    SELECT connector_id, revision,
           CASE
               WHEN name = 'tasks.max' AND number IS NULL THEN 'TASKS'
               WHEN name = 'tasks.max' AND number > 16 THEN 'MANY_TASKS'
               WHEN name = 'http.source.poll.interval.ms' AND number < 1000 THEN 'SHORT_POLL'
               WHEN name = 'ssl.enabled' AND value = 'false' THEN 'SSL_OFF'
               WHEN name = 'http.auth.type' AND value = 'none' THEN 'NO_AUTH'
           END
    FROM settings
), graded AS (
    SELECT *, code IN ('MANY_TASKS', 'SHORT_POLL', 'SSL_OFF', 'NO_AUTH') AS mild FROM found
)
SELECT connector_id, revision,
       coalesce(list(code ORDER BY code) FILTER (NOT mild), []) AS errors,
       coalesce(list(code ORDER BY code) FILTER (mild), []) AS warnings,
       count(*) FILTER (NOT mild) = 0 AS can_start
FROM revisions
LEFT JOIN graded USING (connector_id, revision)
GROUP BY connector_id, revision
