WITH settings AS (
    SELECT connector_id, revision, setting_key, setting_value AS value,
           CASE WHEN regexp_full_match(setting_value, '[+-]?[0-9]+')
               THEN try_cast(setting_value AS BIGINT) END AS number
    FROM connector_settings
    WHERE setting_value IS NOT NULL
), found AS (
    SELECT *, 'URL' AS code FROM settings
    WHERE contains(setting_key, 'url')
      AND NOT regexp_full_match(value, 'https?://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]')
    UNION ALL
    SELECT *, 'NUMBER' FROM settings
    WHERE regexp_matches(setting_key, 'timeout|interval|max|port') AND number IS NULL
    UNION ALL
    SELECT *, 'SWITCH' FROM settings
    WHERE contains(setting_key, 'enabled') AND value NOT IN ('true', 'false')
    UNION ALL
    SELECT *, 'POINTER' FROM settings
    WHERE ends_with(setting_key, 'json.pointer') AND value <> ''
      AND (NOT starts_with(value, '/') OR regexp_matches(value, '~[^01]'))
    UNION ALL
    SELECT *, 'CHOICE' FROM settings
    WHERE setting_key = 'pagination.type'
      AND value NOT IN ('offset', 'cursor', 'page', 'link_header', 'custom')
    UNION ALL
    SELECT *, 'UNUSUAL' FROM settings
    WHERE (setting_key = 'rate.limit.requests.per.second' AND number NOT BETWEEN 1 AND 10000)
       OR (setting_key = 'cache.response.max.size' AND number > 10000)
)
SELECT connector_id, revision, setting_key, code, if(code = 'UNUSUAL', 'WARNING', 'ERROR') AS severity
FROM found
