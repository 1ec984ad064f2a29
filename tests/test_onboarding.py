"""Tests for building the API table from connector settings. All settings are dummy values."""

from feedmill.operators import onboarding
from feedmill.plans.settings import apis_from_settings
from feedmill.sources.tables import CONFIGS, SETTINGS
from tests.support import collect_rows, table


def connector(path, pagination, **overrides):
    return {
        "http.api.base.url": "https://shop.example",
        "api1.http.api.path": path,
        "api1.topics": path.strip("/"),
        "api1.http.response.data.json.pointer": "/data",
        "api1.retry.backoff.ms": "1",
        "api1.max.retries": "2",
        "api1.http.request.parameters": "shelf = a b",
        "pagination.type": pagination,
        "pagination.page.size": "2",
    } | overrides


def api_table(spark, revisions):
    rows = [
        (*revision_key, key, value)
        for revision_key, settings in revisions.items()
        for key, value in settings.items()
    ]
    return onboarding.build_api_table(table(spark, rows, SETTINGS.schema))


def test_builds_api_table_from_latest_valid_revision(spark):
    chained_settings = connector("/firms", None) | {
        "apis.num": "3",
        "tasks.max": "2",
        "api.chaining.parent.child.relationship": "api2:api1, api3 : api2",
        "field.encryption.enabled": "true",
        "field.encryption.rules": "ssn:AES_GCM",
        **{
            f"api{n}.{key}": "x"
            for n in (2, 3, 4)
            for key in ("http.api.path", "topics")
        },
    }
    apis_df = api_table(
        spark,
        {
            (7, 1): connector("/old", "page"),
            (7, 2): chained_settings,
            (7, 3): chained_settings | {"apis.num": "5"},
        },
    )
    columns = (
        "api_id",
        "api_name",
        "task_no",
        "parent_api_id",
        "max_retries",
        "http_method",
        "encryption_rules",
    )
    assert sorted(collect_rows(apis_df.select(*columns))) == [
        (701, "api1", 0, None, 2, "GET", "ssn:AES_GCM"),
        (702, "api2", 1, 701, 5, "GET", "ssn:AES_GCM"),
        (703, "api3", 0, 702, 5, "GET", "ssn:AES_GCM"),
    ]


def test_sample_settings_produce_complete_api_table(spark, data_root):
    apis_df = apis_from_settings(spark, str(data_root / "sf0.01"))
    assert apis_df.dtypes == CONFIGS.read(spark, str(data_root / "sf0.01")).dtypes
    required_values = collect_rows(
        apis_df.select(
            "api_id", "topic", "base_url", "api_path", "task_no", "connector_name"
        )
    )
    assert len({row[0] for row in required_values}) == len(required_values) > 0
    assert all(None not in row for row in required_values)


def test_excludes_apis_that_fail_task_validation(spark):
    revisions = {
        (1, 1): connector("/a", "page", **{"api1.http.offset.mode": "CHAINING"}),
        (2, 1): connector("/b", "page", **{"api1.max.retries": "-3"}),
        (3, 1): connector("/c", "page"),
    }
    assert collect_rows(api_table(spark, revisions).select("api_id")) == [(301,)]
