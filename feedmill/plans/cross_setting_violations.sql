WITH revisions AS (
    SELECT connector_id, revision,
           map_from_entries(list((setting_key, setting_value))) AS settings,
           coalesce(list(setting_key) FILTER (regexp_matches(setting_value, '[^\x00-\x20]')), []) AS filled
    FROM connector_settings
    GROUP BY connector_id, revision
), must_be_filled AS (
    SELECT *, 'http.auth.oauth2.' || unnest(['client.id', 'client.secret', 'token.url']) AS setting_key,
           'OAUTH2_CONFIG_ERROR' AS code
    FROM revisions
    WHERE settings['http.auth.type'] = 'oauth2'
    UNION ALL
    SELECT *, 'ssl.keystore.password', 'SSL_CONFIG_ERROR' FROM revisions
    WHERE settings['ssl.enabled'] = 'true' AND list_contains(filled, 'ssl.keystore.location')
    UNION ALL
    SELECT *, 'ssl.certificate.pins', 'SSL_CONFIG_ERROR' FROM revisions
    WHERE settings['ssl.certificate.pinning.enabled'] = 'true'
)
SELECT connector_id, revision, setting_key, code FROM must_be_filled
WHERE NOT list_contains(filled, setting_key)
UNION ALL
SELECT connector_id, revision, 'ssl.validation.level', 'SSL_CONFIG_ERROR' FROM revisions
WHERE settings['ssl.enabled'] = 'true'
  AND settings['ssl.validation.level'] NOT IN ('STRICT', 'RELAXED', 'DISABLED')
UNION ALL
SELECT connector_id, revision, 'pagination.cursor.param', 'PAGINATION_CONFIG_ERROR' FROM revisions
WHERE settings['pagination.type'] = 'cursor' AND settings['pagination.cursor.param'] IS NULL
UNION ALL
SELECT connector_id, revision, 'rate.limit.algorithm', 'RATE_LIMIT_CONFIG_ERROR' FROM revisions
WHERE settings['rate.limit.enabled'] = 'true'
  AND settings['rate.limit.algorithm']
      NOT IN ('TOKEN_BUCKET', 'SLIDING_WINDOW', 'FIXED_WINDOW', 'LEAKY_BUCKET')
