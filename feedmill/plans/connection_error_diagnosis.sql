WITH unanswered AS (
    SELECT DISTINCT request_id, api_id, error_class, lower(error_message) AS message
    FROM request_log
    WHERE status_code IS NULL
), diagnosed AS (
    SELECT request_id, api_id,
           CASE
               WHEN contains(error_class, 'SSL') OR error_class = 'CertificateException'
                 OR regexp_matches(message, 'ssl|tls|certificate|handshake') THEN 'SSL_TLS_ERROR'
               WHEN error_class IN ('ConnectException', 'ConnectionClosedException')
                 OR (contains(message, 'connection') AND regexp_matches(message, 'closed|refused'))
                   THEN 'CONNECTION_ERROR'
               WHEN error_class = 'SocketTimeoutException'
                 OR regexp_matches(message, 'timeout|timed out') THEN 'TIMEOUT_ERROR'
               WHEN error_class = 'UnknownHostException'
                 OR regexp_matches(message, 'unknown host|name resolution') THEN 'DNS_ERROR'
               WHEN regexp_matches(message, 'unauthorized|authentication|401|403')
                   THEN 'AUTHENTICATION_ERROR'
               ELSE 'GENERIC_ERROR'
           END AS diagnosis,
           CASE
               WHEN starts_with(error_class, 'SSL')
                 OR error_class IN ('CertificateException', 'UnknownHostException') THEN 'HIGH'
               ELSE 'MEDIUM'
           END AS severity
    FROM unanswered
)
SELECT *,
       CASE diagnosis
           WHEN 'SSL_TLS_ERROR'
               THEN 'No secure channel could be agreed; check certificates and protocol versions.'
           WHEN 'CONNECTION_ERROR'
               THEN 'The server refused or dropped the connection; check that it is reachable.'
           WHEN 'TIMEOUT_ERROR'
               THEN 'No answer came in time; check the server''s load and the timeouts.'
           WHEN 'DNS_ERROR'
               THEN 'The host name did not resolve; check the base URL and name service.'
           WHEN 'AUTHENTICATION_ERROR'
               THEN 'The credentials were not accepted; check that they are current.'
           ELSE 'The failure fits no known pattern; read its message.'
       END AS description
FROM diagnosed
