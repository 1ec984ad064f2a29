"""Tests that skewed keys are distributed and query plans avoid unnecessary scans and shuffles."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from feedmill.catalog import jobs
from feedmill.operators import binary, chains, extraction, messages, paging, skew
from feedmill.operators.skew import HOT_KEY_ROWS_CONF, HotKeys
from feedmill.operators.timeline import SLICE_COLUMN, PreviousValue, Timeline, position
from feedmill.plans import ingest
from feedmill.session import count_idle_cores
from feedmill.sources.intake import IncrementalLoad
from feedmill.sources.tables import (
    CONFIGS,
    RECORD_SCHEMAS,
    RESPONSES,
    read_configs_with_options,
)
from tests.models import MODELS, Tables
from tests.support import (
    assert_same_rows,
    copy_tables,
    collect_rows,
    run_job,
    setting,
    replace_columns,
)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 30,000 rows, a third of which have a null key."""
    with setting(spark, HOT_KEY_ROWS_CONF, 500):
        yield spark.range(30_000).withColumn(
            "key", F.when(F.col("id") % 3 != 0, F.col("id") % 1000)
        )


def test_hot_key_is_split_into_small_slices(skewed):
    timeline = Timeline.of(skewed, ["key"], ["id"])
    sizes = [
        size for _, size in collect_rows(timeline.sliced.groupBy(SLICE_COLUMN).count())
    ]
    assert sum(sizes) == 10_000 and max(sizes) < 1000
    ranked_df = timeline.running(
        rank=position(), before=PreviousValue(F.col("id"))
    ).rows.filter(F.isnull("key"))
    actual = sorted(collect_rows(ranked_df.select("rank", "id", "before")))
    assert actual == [(n + 1, 3 * n, 3 * n - 3 if n else None) for n in range(10_000)]


def test_key_with_few_large_pages_is_detected_as_hot(spark):
    body = "[" + ",".join(['{"id":1}'] * 91) + "]"
    pages_df = spark.range(6).select(
        (F.col("id") < 3).alias("key"), F.when(F.col("id") < 3, body).alias("body")
    )
    with setting(spark, HOT_KEY_ROWS_CONF, 200):
        _, hot_df = HotKeys.find(
            pages_df, ["key"], weight=extraction.estimate_record_count()
        ).split(pages_df)
    assert collect_rows(hot_df.select("key")) == [(True,)] * 3


def test_date_range_uses_partition_pruning_and_predicate_pushdown(
    spark, sample, tmp_path
):
    responses_df = RESPONSES.read(spark, sample.folder).withColumn(
        "request_date", F.to_date("requested_at")
    )
    responses_df.write.partitionBy("request_date").parquet(
        f"{tmp_path}/api_responses.parquet"
    )
    CONFIGS.read(spark, sample.folder).write.parquet(f"{tmp_path}/api_configs.parquet")
    plan = get_query_plan(
        IncrementalLoad(
            spark, str(tmp_path), None, ["2025-05-14", "2025-05-14"]
        ).responses()
    )
    assert (
        re.search(r"PartitionFilters.*>= 2025-05-14", plan)
        and "LessThan(requested_at" in plan
    )


@pytest.mark.parametrize("listed", [0, 1000])
def test_deduplicates_above_and_below_duplicate_key_limit(spark, monkeypatch, listed):
    monkeypatch.setattr(extraction, "MAX_LISTED_COPIES", listed)
    df = spark.range(150).select((F.col("id") % 100).alias("id"))
    assert sorted(collect_rows(extraction.deduplicate_wide_rows(df, "id"))) == [
        (n,) for n in range(100)
    ]


def test_small_table_is_deduplicated_in_one_shuffle(spark, tmp_path):
    id_col = F.col("id") % 20_000
    df = spark.range(30_000).select(
        id_col.alias("id"), F.sha2(id_col.cast("string"), 256)
    )
    df.toDF("id", "body").coalesce(1).write.parquet(path := f"{tmp_path}/rows")
    assert count_idle_cores(stored_df := spark.read.parquet(path))
    deduplicated_df = extraction.deduplicate_wide_rows(stored_df, "id")
    assert (
        len(re.findall(r"^\(\d+\) \w*Exchange", get_query_plan(deduplicated_df), re.M))
        == 1
    )
    assert sorted(collect_rows(deduplicated_df)) == sorted(set(collect_rows(stored_df)))


def test_receipts_for_large_input_skip_record_extraction(spark, awkward, monkeypatch):
    responses_df, configs_df = (
        table.read(spark, awkward.folder) for table in (RESPONSES, CONFIGS)
    )
    classified_df = extraction.classify_responses(responses_df, configs_df, "left")
    records_df = extraction.explode_records(messages.with_receipts(classified_df, None))
    _, combined_df = messages.split_receipts(records_df, "record_seq", "record_source")
    monkeypatch.setattr(messages, "SEPARATE_RECEIPTS_BYTES", 0)
    _, separate_df = messages.split_receipts(records_df, "record_seq", "record_source")
    assert "record_source" in get_query_plan(
        combined_df
    ) and "record_source" not in get_query_plan(separate_df)
    assert sorted(collect_rows(separate_df), key=repr) == sorted(
        collect_rows(combined_df), key=repr
    )
    assert separate_df.count() == responses_df.count()


def test_hot_api_ingest_is_distributed_across_partitions(
    spark, sample, tmp_path, monkeypatch
):
    hot_api_id = min(
        api_id
        for api_id in sample.apis
        if sample.option(api_id, "output_format") == "AVRO"
    )
    folder = copy_tables(
        sample.folder,
        tmp_path / "data",
        api_responses=lambda rows: replace_columns(
            rows, api_id=[hot_api_id] * len(rows)
        ),
    )
    partition_sizes = []

    def split_receipts_spy(rows, *columns):
        records_df, receipts_df = messages.split_receipts(rows, *columns)
        partition_sizes.extend(
            n
            for _, n in collect_rows(
                receipts_df.groupBy(F.spark_partition_id()).count()
            )
        )
        return records_df, receipts_df

    monkeypatch.setattr(ingest, "split_receipts", split_receipts_spy)
    with (
        setting(spark, HOT_KEY_ROWS_CONF, 20),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        actual = collect_rows(run_job(ingest.binary_ingest, spark, folder))
    assert actual and max(partition_sizes) < sum(partition_sizes) / 2
    assert_same_rows(actual, MODELS["binary_ingest"](Tables(folder)))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS fact")
    expected = collect_rows(skewed.join(lookup_df, "key", how))
    for is_hot in (F.lit(True), F.col("key") < 10):
        actual = collect_rows(
            HotKeys(is_hot, 7).join(skewed, lookup_df, ["key"], "id", how)
        )
        assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_binary_fields_are_read_without_parsing_a_path_per_record(spark, sample):
    configs_df = messages.with_message_settings(
        read_configs_with_options(spark, sample.folder)
    )
    apis_df = binary.with_message_fields(
        configs_df, RECORD_SCHEMAS.read(spark, sample.folder)
    )
    pages_df = extraction.classify_responses(
        RESPONSES.read(spark, sample.folder), apis_df
    )
    pages_df = messages.with_receipts(paging.with_odata_links(pages_df), None)
    messages_df = messages.to_messages(pages_df, F.lit(None).cast("binary")).withColumn(
        "edition", F.lit(0)
    )
    plan = get_query_plan(
        binary.encode_messages(spark.createDataFrame([], messages_df.schema))
    )
    assert "variant_get(" in plan and "concat($" not in plan


def test_timeline_deduplicates_hot_key_rows(skewed):
    duplicated_df = skewed.withColumn(
        "id", F.when(F.isnull("key"), 0).otherwise(F.col("id"))
    )
    assert Timeline.of(duplicated_df, ["key"], ["id"]).sliced.count() == 1


def test_exceeding_hot_key_limit_treats_all_keys_as_hot(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 3)
    regular_df, hot_df = HotKeys.find(
        skewed.withColumn("key", F.col("id") % 5), ["key"]
    ).split(skewed)
    assert (regular_df.count(), hot_df.count()) == (0, 30_000)


def test_join_with_large_aggregate_splits_skewed_partition(spark):
    df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        joined_df = skew.join_aggregate(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
        totals_df.collect()
    assert "skew=true" in get_query_plan(totals_df)


def test_long_chain_is_traversed_by_pointer_doubling(spark):
    node = F.col("id").cast("string")
    links_df = spark.range(1500).select(
        F.lit(1).alias("run"),
        node.alias("node"),
        F.when(F.col("id") == 1199, 700)
        .otherwise(F.col("id") + 1)
        .cast("string")
        .alias("successor"),
        F.when(F.col("id") >= 100, F.col("id")).alias("start_rank"),
    )
    for hot_keys in (HotKeys(), HotKeys(F.lit(True), 4)):
        actual = sorted(
            collect_rows(
                chains.walk_chains(links_df, ["run"], hot_keys).select(
                    "hop", "node", "ending"
                )
            )
        )
        assert actual == [
            (hop, str(hop + 100), "LOOP" if hop == 1099 else None)
            for hop in range(1100)
        ]


def test_find_roots_handles_deep_hierarchies_and_long_cycles(spark):
    parent = (
        F.when(F.col("id") == 300, 599)
        .when(F.col("id") == 600, -1)
        .when(F.col("id") > 0, F.col("id") - 1)
    )
    roots_df = chains.find_roots(
        spark.range(900).select(F.col("id").alias("node"), parent.alias("parent"))
    )
    assert sorted(collect_rows(roots_df)) == [
        *((n, "OK", 0, n) for n in range(300)),
        *((n, "CYCLE", None, None) for n in range(300, 600)),
        *((n, "MISSING_PARENT", None, None) for n in range(600, 900)),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "alert_conditions",
        "cache_ttl_lookup",
        "circuit_breaker_states",
        "failure_streaks",
    ],
)
def test_deduplication_and_ordering_share_one_shuffle(spark, sample, name):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_query_plan(jobs()[name](spark, sample.folder)),
                re.M,
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "page_continuation",
        "pagination_stats",
        "cursor_page_walk",
        "snapshot_record_diff",
    ],
)
def test_reports_parse_each_body_once_without_shuffling_it(spark, sample, name):
    plan = get_query_plan(jobs()[name](spark, sample.folder))
    assert len(re.findall(r"parseJson\(concat\(\[, ", plan)) == 1
    assert not any(
        "body#" in columns for columns in re.findall(r"\) Exchange\nInput.*", plan)
    )
