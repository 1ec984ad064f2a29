"""Convert response pages to topic messages and quarantine those that cannot be converted."""

from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import ciphers
from feedmill.functions.arrays import as_struct
from feedmill.functions.urls import join_url
from feedmill.operators import protection
from feedmill.operators.extraction import (
    PAGE_ORDER,
    RECORD_IDENTITY,
    explode_records,
    page_data,
    record,
    unreadable_reason,
)
from feedmill.operators.offsets import offset_path
from feedmill.operators.schemas import bad_fields
from feedmill.session import materialize, get_input_size_bytes
from feedmill.sources.rule_tables import DeclaredField

MESSAGE_COLUMNS = (
    *RECORD_IDENTITY,
    "api_id",
    "topic",
    "key",
    "value",
    "source_url",
    "source_offset",
    "record_key",
    "key_sealed",
    "requested_at",
    "processed_at",
)

# API settings used to build messages, and those used to add OData links to them.
MESSAGE_SETTINGS = (
    "topic",
    "base_url",
    "api_path",
    "offset_mode",
    "data_pointer",
    "offset_pointer",
)
LINK_SETTINGS = (
    "token_mode",
    "next_link_field",
    "delta_link_field",
    "skip_token_param",
    "delta_token_param",
)

# Above this input size, materializing receipts separately is cheaper than rescanning the records.
SEPARATE_RECEIPTS_BYTES = 64 << 20

DELIVERY_KEY = ("api_id", "record_key", "version")
_QUARANTINE_COLUMNS = (
    "response_id",
    "api_id",
    "requested_at",
    "request_url",
    "status_code",
    "error_class",
    "error_message",
    "reason",
    "body",
    "sealed",
)


def with_message_settings(configs: DataFrame) -> DataFrame:
    """Add each API's `field_rules`, `offset_path` and `source_url`, needed to build messages."""
    source_url = join_url(F.col("base_url"), F.col("api_path"))
    return protection.with_field_rules(configs).withColumns(
        {"offset_path": offset_path(), "source_url": source_url}
    )


def with_receipts(classified: DataFrame, key: Column | None, *facts: str) -> DataFrame:
    """Add a `receipt` struct with each response's outcome to the output of `classify_responses`.

    The receipt is carried on the response's records, so a single pass produces both. For a
    rejected response it includes the body. If `key` is given, the whole body is encrypted whenever
    it may contain fields covered by an encryption rule.
    """
    df = classified.withColumns(
        {"_body": F.when(F.col("rejected"), F.col("body")), "sealed": F.lit(False)}
    )
    df = df if key is None else protection.seal_whole(df, "_body", key)
    return df.withColumn("receipt", _build_receipt(facts)).drop("_body", "sealed")


@cache
def _build_receipt(facts: tuple[str, ...]) -> Column:
    outcome = F.col("outcome")
    reason = F.when(outcome == "DATA_FORMAT", unreadable_reason("body")).otherwise(
        outcome
    )
    fields = {name: F.col(name) for name in (*_QUARANTINE_COLUMNS, "rejected", *facts)}
    return as_struct(fields | {"reason": reason, "body": F.col("_body")})


def carries_receipt() -> Column:
    """Return true for a response's first record, or its placeholder row if it has no records."""
    return F.coalesce("record_seq", F.lit(0)) == 0


def split_receipts(
    rows: DataFrame, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Materialize rows derived from `with_receipts` and split them into records and receipts.

    The quarantine, offsets and ledger each read the receipts, and checkpoints do not support column
    pruning. For large inputs, receipts are materialized separately to avoid rescanning the records.
    """
    receipt = F.when(carries_receipt(), F.col("receipt")).alias("receipt")
    combined = materialize(rows.select(*columns, *_edition_columns(rows), receipt))
    records = combined.filter(F.isnotnull("record_seq")).drop("receipt")
    receipts = combined.filter(F.isnotnull("receipt")).select(
        "receipt.*", *_edition_columns(rows)
    )
    if get_input_size_bytes(rows) > SEPARATE_RECEIPTS_BYTES:
        receipts = materialize(receipts)
    return records, receipts


def quarantined(receipts: DataFrame) -> DataFrame:
    """Return the rejected responses in `receipts`, each with its rejection `reason`."""
    return receipts.filter("rejected").select(
        *_QUARANTINE_COLUMNS, *_edition_columns(receipts)
    )


def _edition_columns(rows: DataFrame) -> list[str]:
    """Return the settings version column, `edition`, if present, so it propagates to outputs."""
    return ["edition"] if "edition" in rows.columns else []


def extract_keyed_records(pages: DataFrame, offset: Column | None = None) -> DataFrame:
    """Explode pages into records and add their `record_key` and `source_offset`.

    `pages` must include the columns from `with_message_settings`. Both values are read before
    encryption, since polling cannot resume from a ciphertext. If given, `offset` overrides the
    value at the API's offset pointer.
    """
    data, record_json = page_data(), record()
    pages_with_rules = protection.with_relevant_rules(
        pages, F.coalesce(data.element_names, data.names)
    )
    offset = _offset_text() if offset is None else offset
    return explode_records(pages_with_rules).withColumns(
        {"source_offset": offset, "record_key": record_json["id"].text}
    )


@cache
def _offset_text() -> Column:
    return record().at(F.col("offset_path")).text


def with_message_values(records: DataFrame, key: Column) -> DataFrame:
    """Add the remaining `MESSAGE_COLUMNS` to the output of `extract_keyed_records`.

    `value` is the original record with encryption rules applied; a JSON string is unquoted. If a
    rule covers the id, `record_key` is an encrypted token and `key_sealed` is true. See
    `decrypt_record_key`.
    """
    record_json = record()
    record_key = F.col("record_key")
    is_id_sensitive = protection.is_ruled("id")
    encrypted_json = protection.with_ciphertexts("record_source")
    string_value = F.when(
        record_json.source.startswith('"'), record_json.value.cast("string")
    )
    return protection.with_sealed_fields(records, record_json, key).withColumns(
        {
            "key": F.lit(None).cast("string"),
            "value": string_value.when(record_json.source != "null", encrypted_json),
            "record_key": F.when(
                is_id_sensitive, ciphers.encrypt_token(record_key, key)
            ).otherwise(record_key),
            "key_sealed": is_id_sensitive,
            "processed_at": F.current_timestamp(),
        }
    )


def decrypt_record_key(key: Column) -> Column:
    """Return the plaintext record id of a written message, decrypting it if necessary."""
    record_key = F.col("record_key")
    return (
        F.when(F.col("key_sealed"), ciphers.decrypt(record_key, key))
        .otherwise(record_key)
        .alias("record_key")
    )


def to_messages(
    pages: DataFrame, key: Column, offset: Column | None = None
) -> DataFrame:
    """Explode pages into records with the `MESSAGE_COLUMNS`, keeping all other columns.

    `pages` must include the columns from `with_message_settings`.
    """
    return with_message_values(extract_keyed_records(pages, offset), key)


def validate_messages(
    pages: DataFrame, schemas: Mapping[str, Sequence[DeclaredField]], key: Column
) -> tuple[DataFrame, DataFrame]:
    """Build messages, validate them against `schemas` and return them with the response receipts.

    Adds `bad_fields`, `rejected` and `version`. The version is the text of `updated_at`, tokenized
    if an encryption rule covers it. A record without a key gets a unique version.
    """
    record_json = record()
    updated_at = record_json["updated_at"].text
    is_sensitive = protection.is_ruled("updated_at")
    version = F.when(F.isnull("record_key"), F.concat_ws("/", *RECORD_IDENTITY))
    version = version.when(
        is_sensitive, ciphers.encrypt_token(updated_at, key)
    ).otherwise(updated_at)
    strict_entity = F.when(F.col("schema_enforce") == "STRICT", F.col("entity"))
    validated, receipts = split_receipts(
        to_messages(pages, key),
        *MESSAGE_COLUMNS,
        *("connector_name", "task_no", "request_url", "status_code", "retry_count"),
        bad_fields(record_json, strict_entity, schemas).alias("bad_fields"),
        version.alias("version"),
    )
    return validated.withColumn("rejected", F.size("bad_fields") > 0), receipts


def deduplicate_deliveries(validated: DataFrame) -> DataFrame:
    """Return the earliest accepted message for each API, record key and version."""
    first_message = F.min_by(
        F.struct(*MESSAGE_COLUMNS, "version"), F.struct(*PAGE_ORDER, "record_seq")
    )
    return (
        validated.filter(~F.col("rejected"))
        .groupBy(*DELIVERY_KEY)
        .agg(first_message.alias("first"))
        .select("first.*")
    )


def reconcile(
    validated: DataFrame, topics: DataFrame, dead_letters: DataFrame, configs: DataFrame
) -> DataFrame:
    """Count each configured API's records by outcome and check the counts against the sinks."""

    def label_rows(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("api_id", F.lit(name).alias("kind"))

    def find_stored_rows(
        table: DataFrame, expected: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        join_key = F.struct(*key_cols).alias("identity")
        return table.select("api_id", join_key).join(
            expected.select(join_key), "identity", "left_semi"
        )

    rejected = validated.filter("rejected")
    delivered = validated.filter(~F.col("rejected")).select(*DELIVERY_KEY).distinct()
    rows_by_kind = {
        "extracted": validated,
        "rejected": rejected,
        "delivered": delivered,
        "in_topics": find_stored_rows(topics, delivered, DELIVERY_KEY),
        "in_dead_letters": find_stored_rows(dead_letters, rejected, RECORD_IDENTITY),
    }
    counts = (
        reduce(
            DataFrame.union,
            (label_rows(rows, name) for name, rows in rows_by_kind.items()),
        )
        .groupBy("api_id")
        .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in rows_by_kind))
    )
    counts_match = (F.col("in_topics") == F.col("delivered")) & (
        F.col("in_dead_letters") == F.col("rejected")
    )
    duplicates = F.col("extracted") - F.col("rejected") - F.col("delivered")
    return (
        configs.select("api_id")
        .join(counts, "api_id", "left")
        .fillna(0)
        .select(
            "api_id",
            "extracted",
            "rejected",
            duplicates.alias("duplicates"),
            "delivered",
            counts_match.alias("reconciled"),
        )
    )
