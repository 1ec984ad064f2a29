WITH settings AS (
    SELECT *, revision = max(revision) OVER (PARTITION BY connector_id) AS in_latest
    FROM connector_settings
)
SELECT connector_id, revision, setting_key,
       CASE
           WHEN length(setting_value) <= 8 THEN '***'
           ELSE left(setting_value, 4)
               || repeat('*', least(length(setting_value) - 8, 10))
               || right(setting_value, 4)
       END AS masked_value,
       in_latest
FROM settings
WHERE regexp_matches(lower(setting_key), 'password|secret|token|key|credential')
  AND NOT regexp_matches(setting_value, '^\$\{(env|file|vault):')
