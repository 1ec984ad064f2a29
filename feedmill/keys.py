"""Encryption key loading for jobs. There is no default key, and keys are never generated."""

import base64
import os

import pyarrow as pa
from pyspark.sql import Column, SparkSession

KEY_ENV_VAR = "FEEDMILL_KEY"
NEW_KEY_ENV_VAR = "FEEDMILL_NEW_KEY"
AES_KEY_BYTES = (16, 24, 32)


def load_key_bytes(key: bytes | None, env_var: str = KEY_ENV_VAR) -> bytes:
    """Return `key`, falling back to the base64-decoded `env_var`; raise if neither is set."""
    if key is None:
        if env_var not in os.environ:
            raise ValueError(
                f"This job needs an encryption key: pass one or set {env_var}."
            )
        key = base64.b64decode(os.environ[env_var], validate=True)
    if len(key) not in AES_KEY_BYTES:
        raise ValueError("An AES key has 16, 24 or 32 bytes.")
    return bytes(key)


def key_column(
    spark: SparkSession, key: bytes | None, env_var: str = KEY_ENV_VAR
) -> Column:
    """Return the key from `load_key_bytes` as a scalar subquery.

    A literal would leak the key, because Spark prints literals in query plans and logs.
    """
    return spark.createDataFrame(
        pa.table({"secret": [load_key_bytes(key, env_var)]})
    ).scalar()
