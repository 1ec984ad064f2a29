WITH steps AS (
    SELECT connector_id, revision,
           lag(revision) OVER (PARTITION BY connector_id ORDER BY revision) AS previous_revision
    FROM (SELECT DISTINCT connector_id, revision FROM connector_settings)
), compared AS (
    SELECT steps.connector_id, steps.revision, setting_key, previous_revision,
           max(setting_value) FILTER (s.revision = previous_revision) AS old_value,
           max(setting_value) FILTER (s.revision = steps.revision) AS new_value
    FROM steps
    JOIN connector_settings s
      ON s.connector_id = steps.connector_id AND s.revision BETWEEN previous_revision AND steps.revision
    GROUP BY ALL
)
SELECT connector_id, revision, setting_key, previous_revision,
       CASE
           WHEN old_value IS NULL THEN 'ADDITION'
           WHEN new_value IS NULL THEN 'REMOVAL'
           ELSE 'MODIFICATION'
       END AS change_type,
       old_value, new_value,
       change_type = 'MODIFICATION' AND (
           setting_key IN ('http.auth.type', 'http.api.base.url')
           OR (starts_with(setting_key, 'ssl.') AND old_value = 'true' AND new_value = 'false')
       ) AS is_breaking
FROM compared
WHERE old_value IS DISTINCT FROM new_value
