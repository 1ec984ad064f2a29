"""Classify failed requests by HTTP status, exception class and error message."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.arrays import switch_case
from feedmill.functions.text import contains_any

# Exception classes and message keywords used to categorize failures.
NETWORK_ERRORS = ("ConnectException", "SocketTimeoutException", "UnknownHostException")
NETWORK_ERROR_KEYWORDS = ("connection", "timeout")
FORMAT_ERROR_KEYWORDS = ("json", "parse", "format")
CONFIGURATION_ERRORS = ("IllegalArgumentException", "IllegalStateException")
CONFIGURATION_ERROR_KEYWORDS = ("config", "invalid")

DIAGNOSIS_DESCRIPTIONS = {
    "SSL_TLS_ERROR": "No secure channel could be agreed; check certificates and protocol versions.",
    "CONNECTION_ERROR": "The server refused or dropped the connection; check that it is reachable.",
    "TIMEOUT_ERROR": "No answer came in time; check the server's load and the timeouts.",
    "DNS_ERROR": "The host name did not resolve; check the base URL and name service.",
    "AUTHENTICATION_ERROR": "The credentials were not accepted; check that they are current.",
    "GENERIC_ERROR": "The failure fits no known pattern; read its message.",
}


def is_success(status: Column) -> Column:
    """Return whether the status is 2xx. A null status (no response) counts as a failure."""
    return F.coalesce(status.between(200, 299), F.lit(False))


def error_category(
    status: Column, error_class: Column, error_message: Column
) -> Column:
    """Categorize a failure. The HTTP status takes precedence over the exception."""
    message = F.lower(error_message)
    is_config_error = error_class.isin(*CONFIGURATION_ERRORS) | contains_any(
        message, CONFIGURATION_ERROR_KEYWORDS
    )
    return (
        F.when(status.isin(401, 403), "AUTHENTICATION")
        .when(status == 429, "RATE_LIMIT")
        .when(status.between(400, 499), "CLIENT_ERROR")
        .when((status >= 500) | _is_network_error(error_class, message), "TRANSIENT")
        .when(contains_any(message, FORMAT_ERROR_KEYWORDS), "DATA_FORMAT")
        .when(is_config_error, "CONFIGURATION")
        .otherwise("UNKNOWN")
    )


def trips_circuit_breaker(
    status: Column, error_class: Column, error_message: Column
) -> Column:
    """Return whether a failure suggests that the API is overloaded or down; never null."""
    is_unhealthy_status = (status == 429) | (status >= 500)
    return F.coalesce(
        is_unhealthy_status,
        _is_network_error(error_class, F.lower(error_message)),
        F.lit(False),
    )


def classify_connection_error(error_class: Column, error_message: Column) -> Column:
    """Classify why a request got no response, returning a key of `DIAGNOSIS_DESCRIPTIONS`."""
    message = F.lower(error_message)

    def has_keyword(*keywords: str) -> Column:
        return contains_any(message, keywords)

    is_tls_error = error_class.contains("SSL") | (error_class == "CertificateException")
    is_connection_error = error_class.isin(
        "ConnectException", "ConnectionClosedException"
    )
    is_timeout = error_class == "SocketTimeoutException"
    is_dns_error = error_class == "UnknownHostException"
    return (
        F.when(
            is_tls_error | has_keyword("ssl", "tls", "certificate", "handshake"),
            "SSL_TLS_ERROR",
        )
        .when(
            is_connection_error
            | (has_keyword("connection") & has_keyword("closed", "refused")),
            "CONNECTION_ERROR",
        )
        .when(is_timeout | has_keyword("timeout", "timed out"), "TIMEOUT_ERROR")
        .when(
            is_dns_error | has_keyword("unknown host", "name resolution"), "DNS_ERROR"
        )
        .when(
            has_keyword("unauthorized", "authentication", "401", "403"),
            "AUTHENTICATION_ERROR",
        )
        .otherwise("GENERIC_ERROR")
    )


def diagnosis_description(diagnosis: Column) -> Column:
    """Return the troubleshooting message for a diagnosis code."""
    return switch_case(
        diagnosis,
        {name: F.lit(text) for name, text in DIAGNOSIS_DESCRIPTIONS.items()},
        F.lit(None),
    )


def connection_severity(error_class: Column) -> Column:
    """Return HIGH for non-retryable failures and MEDIUM otherwise."""
    is_permanent = error_class.isin("CertificateException", "UnknownHostException")
    return F.when(error_class.startswith("SSL") | is_permanent, "HIGH").otherwise(
        "MEDIUM"
    )


def _is_network_error(error_class: Column, lower_message: Column) -> Column:
    return error_class.isin(*NETWORK_ERRORS) | contains_any(
        lower_message, NETWORK_ERROR_KEYWORDS
    )
