"""Pagination analysis of ingested responses: reconstruct page sequences and find missing pages.

A run is one pass through an API's pages. If a run fetched the same page more than once, the
earliest fetch is used.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import paging, paths, urls
from feedmill.functions.arrays import bind_once
from feedmill.functions.errors import is_success
from feedmill.functions.headers import get_link_url
from feedmill.functions.numbers import ceil_div, floor_div, percent
from feedmill.functions.text import is_blank, null_if_empty, to_integer
from feedmill.operators.chains import MAX_IN_MEMORY_CHAIN_LENGTH, walk_chains
from feedmill.operators.extraction import (
    PAGE_ORDER,
    body,
    with_non_inlined_column,
    pages,
    parse_bodies,
    record_count,
)
from feedmill.operators.skew import HotKeys
from feedmill.operators.timeline import Timeline, RunningSum, position

RUN_KEY = ("api_id", "run_id")
NUMBERED_PAGINATION_TYPES = ("OFFSET_LIMIT", "PAGE_SIZE")
_PAGES_PER_BLOCK = 10_000


def filter_odata_apis(configs: DataFrame) -> DataFrame:
    """Return the configs of APIs that use OData pagination."""
    return configs.filter(F.col("offset_mode") == "ODATA_PAGINATION")


def extract_pagination_fields(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Extract each page's cursor, row count, has-more flag and total using common field names."""
    page = body()
    page_size = F.coalesce("page_size", F.lit(paging.DEFAULT_PAGE_SIZE))
    return (
        parse_bodies(responses, configs, "left")
        .filter(page.exists)
        .select(
            "response_id",
            "api_id",
            paging.next_cursor(page).alias("next_cursor"),
            paging.page_rows(page).alias("page_rows"),
            paging.has_more(page, page_size).alias("has_more"),
            paging.extract_total_as_long(page).alias("total_records"),
        )
        .withColumn("total_records", F.coalesce("total_records", "page_rows"))
        .distinct()
    )


def get_contiguous_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each run's numbered pages from 0 up to its last page, first gap or page cap."""
    page_metadata = F.struct(
        "response_id",
        paging.has_more(body(), F.col("page_size")).alias("has_more"),
        record_count().alias("records"),
    )
    earliest_fetches = (
        _get_numbered_pages(responses, configs)
        .filter(F.isnotnull("page_no"))
        .select(*RUN_KEY, "page_no", "requested_at", page_metadata.alias("page"))
        .groupBy(*RUN_KEY, "page_no")
        .agg(F.min(F.struct("requested_at", "page"))["page"].alias("page"))
    )
    is_final = (~F.col("page.has_more")).cast("int")
    return (
        Timeline.of(
            earliest_fetches, RUN_KEY, ["page_no"], HotKeys.find(responses, RUN_KEY)
        )
        .running(landed=position(), final_pages=RunningSum(is_final))
        .rows.filter(
            (F.col("landed") == F.col("page_no") + 1)
            & (F.col("final_pages") == is_final)
        )
        .select(*RUN_KEY, "page_no", "page.*")
    )


def find_missing_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return the URL of each numbered page implied by a run's latest total but never ingested.

    Page numbers are generated in blocks so that a very large total is spread across many tasks.
    """
    fetched_pages = with_non_inlined_column(
        _get_numbered_pages(responses, configs),
        "total",
        paging.extract_total_as_double(body()),
    )
    latest_page = F.max(F.struct(*PAGE_ORDER, "total", "request_url")).alias("model")
    expected_pages = F.least(
        F.col("model.total") / F.col("page_size"), F.col("max_pages")
    )
    last_page_no = F.col("expected") - 1
    block_end = F.least(F.col("block") + (_PAGES_PER_BLOCK - 1), last_page_no)
    url = build_page_url(F.col("model.request_url"), F.col("page_no"))
    fetched_numbers = (
        _get_numbered_pages(responses, configs).select(*RUN_KEY, "page_no").distinct()
    )
    return (
        fetched_pages.filter(F.isnotnull("total"))
        .groupBy(*RUN_KEY, "pagination_type", "page_size", "max_pages")
        .agg(latest_page)
        .withColumn("expected", F.ceil(expected_pages))
        .filter(F.col("expected") > 0)
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), last_page_no, F.lit(_PAGES_PER_BLOCK))),
        )
        .hint("rebalance")
        .withColumn("page_no", F.explode(F.sequence("block", block_end)))
        .join(fetched_numbers, [*RUN_KEY, "page_no"], "left_anti")
        .select(*RUN_KEY, F.col("page_no").cast("int"), url.alias("request_url"))
    )


def progress(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute progress for each run with numbered pages, using the latest fetch of each page."""
    total = F.col("total_records")
    records = F.col("records")
    page_size = F.col("page_size")
    page_metadata = F.struct(
        *PAGE_ORDER,
        record_count().alias("records"),
        paging.extract_total_as_long(body()).alias("total"),
    )
    can_estimate = (total > 0) & (page_size > 0)
    progress_pct = F.least(percent(records, total), F.lit(100.0))
    remaining_pages = F.greatest(ceil_div(total - records, page_size), F.lit(0))
    return (
        pages(
            responses,
            configs.filter(F.col("pagination_type").isin(*NUMBERED_PAGINATION_TYPES)),
        )
        .select(*RUN_KEY, "page_size", "request_url", page_metadata.alias("page"))
        .groupBy(*RUN_KEY, "page_size", "request_url")
        .agg(F.max("page").alias("page"))
        .groupBy(*RUN_KEY, "page_size")
        .agg(
            F.count("*").alias("pages"),
            F.sum("page.records").alias("records"),
            F.max(F.when(F.isnotnull("page.total"), F.col("page")))["total"].alias(
                "total_records"
            ),
        )
        .withColumns(
            {
                "progress_pct": F.when(can_estimate, progress_pct).otherwise(-1.0),
                "remaining_pages": F.when(can_estimate, remaining_pages).otherwise(-1),
                "records_per_page": records / F.col("pages"),
            }
        )
        .drop("page_size")
    )


def compute_paging_statistics(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Compute page counts, page sizes, latency, retries and current error per configured API."""
    succeeded = F.col("ok")
    page_records = F.col("size")
    non_empty_page_records = F.when(page_records > 0, page_records)
    outcomes = (
        parse_bodies(responses, configs)
        .withColumn("ok", is_success(F.col("status_code")))
        .select(
            "api_id",
            *PAGE_ORDER,
            "ok",
            "duration_ms",
            "retry_count",
            record_count().alias("size"),
            F.when(~succeeded, F.col("error_message")).alias("error"),
        )
        .distinct()
    )
    api_stats = outcomes.groupBy("api_id").agg(
        F.count("*").alias("requests"),
        F.count_if(succeeded).alias("successes"),
        F.sum(page_records).alias("records"),
        F.count_if(succeeded & (page_records == 0)).alias("empty_pages"),
        F.min(non_empty_page_records).alias("min_page_records"),
        F.max(non_empty_page_records).alias("max_page_records"),
        F.avg(non_empty_page_records).alias("mean_page_records"),
        F.avg(F.when(succeeded, F.col("duration_ms"))).alias("mean_request_ms"),
        F.sum("retry_count").alias("retries"),
        percent(F.count_if(succeeded), F.count("*")).alias("success_pct"),
        F.max_by("error", F.struct(*PAGE_ORDER)).alias("last_error"),
    )
    return (
        configs.select("api_id")
        .join(api_stats, "api_id", "left")
        .fillna({"success_pct": 100})
        .fillna(0)
    )


def walk_cursor_pages(
    responses: DataFrame, configs: DataFrame, parameter: str = "cursor"
) -> DataFrame:
    """Return each run's pages reachable by cursor from its first page requested without one."""
    cursor = urls.query_param(F.col("request_url"), parameter)
    # Pages requested with an empty cursor are unreachable, so '' is a safe ID for the start node.
    page_nodes = (
        with_non_inlined_column(
            pages(responses, _filter_by_pagination_type(configs, "CURSOR")),
            "cursor",
            cursor,
        )
        .filter(~F.col("cursor").eqNullSafe(""))
        .withColumns(
            {"node": F.coalesce("cursor", F.lit("")), "successor": _cursor_at_pointer()}
        )
    )
    return _apply_page_cap(
        _walk_pages(page_nodes, F.isnull("cursor"), responses), "next_cursor"
    )


def walk_link_header_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return each run's pages reachable through Link headers from its earliest page."""
    page_nodes = pages(
        responses, _filter_by_pagination_type(configs, "LINK_HEADER")
    ).withColumns(
        {
            "node": F.col("request_url"),
            "successor": get_link_url(F.col("response_headers")),
        }
    )
    return _apply_page_cap(_walk_pages(page_nodes, F.lit(True), responses), "next_url")


def walk_odata_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Count each OData run's pages reachable through next links and report how the chain ends."""
    page_nodes = with_odata_links(
        pages(responses, filter_odata_apis(configs))
    ).withColumns(
        {
            "node": F.col("request_url"),
            "successor": urls.resolve_link(F.col("next_link"), F.col("request_url")),
        }
    )
    page_counts = page_nodes.groupBy(*RUN_KEY).agg(
        F.countDistinct("response_id").alias("landed")
    )
    delta_link = F.when(F.col("ending") == "END", F.col("delta_link"))
    return (
        _walk_pages(page_nodes, F.lit(True), responses, "delta_link")
        .filter(F.isnotnull("ending"))
        .join(page_counts, list(RUN_KEY))
        .select(
            *RUN_KEY,
            (F.col("hop") + 1).alias("pages_reached"),
            (F.col("landed") - F.col("hop") - 1).alias("pages_unreached"),
            F.col("response_id").alias("last_response_id"),
            F.when(F.isnotnull(delta_link), "DELTA")
            .otherwise(F.col("ending"))
            .alias("outcome"),
            delta_link.alias("delta_link"),
        )
    )


def with_odata_links(pages_df: DataFrame) -> DataFrame:
    """Add `link`, `link_type`, `token` and the continuation columns to OData pages.

    `page_offset` is the offset to checkpoint for a restart and `next_path` is the path of the next
    request. Both are available even for pages with no records.
    """
    for columns in _odata_link_columns():
        pages_df = pages_df.withColumns(columns)
    return pages_df


@cache
def _odata_link_columns() -> list[dict[str, Column]]:
    link = F.col("link")
    token = F.col("token")
    path = F.col("api_path")
    has_skip_token = F.isnotnull("skip_token")
    token_only = (F.col("token_mode") == "TOKEN_ONLY") & F.isnotnull(token)
    link_type = (
        F.when(has_skip_token, "NEXTLINK")
        .when(F.isnotnull(token), "DELTALINK")
        .otherwise("UNKNOWN")
    )
    parameter = F.when(has_skip_token, F.col("skip_token_param")).otherwise(
        F.col("delta_token_param")
    )
    next_path = (
        F.when(F.isnull(link), path)
        .when(token_only, urls.append_param(path, parameter, token))
        .when(link.startswith("?"), F.concat(F.substring_index(path, "?", 1), link))
        .otherwise(urls.path_and_query(link))
    )
    return [
        {
            "next_link": paging.extract_link(body(), F.col("next_link_field")),
            "delta_link": paging.extract_link(body(), F.col("delta_link_field")),
        },
        {"link": F.coalesce("next_link", "delta_link")},
        {"skip_token": paging.link_token(link, F.col("skip_token_param"))},
        {
            "token": F.coalesce(
                "skip_token", paging.link_token(link, F.col("delta_token_param"))
            )
        },
        {
            "link_type": link_type,
            "page_offset": F.when(token_only, token).otherwise(
                urls.path_and_query(link)
            ),
            "next_path": next_path,
        },
    ]


def with_next_url(pages_df: DataFrame) -> DataFrame:
    """Add `next_url`, the request URL of the next page, for any pagination type.

    It is null at the end of a run, including after a delta link (which starts the next run) and
    when numbered pagination reaches the page cap. Query parameter names come from the API config.
    """
    page = body()
    url = F.col("request_url")
    page_size = F.col("page_size")
    has_pointer = F.col("next_page_pointer") != ""
    cursor = F.when(has_pointer, _cursor_at_pointer()).otherwise(
        paging.next_cursor(page)
    )

    def build_numbered_url(page_no: Column) -> Column:
        return F.when(
            page_no < F.col("max_pages"),
            build_page_url(url, page_no, _resolve_parameter_name),
        )

    def build_cursor_url(next_cursor: Column) -> Column:
        params = [
            (_resolve_parameter_name("cursor"), next_cursor),
            (_resolve_parameter_name("limit"), page_size),
        ]
        return F.when(
            F.isnotnull(next_cursor),
            urls.with_query_params(url, params, ["cursor", "limit"]),
        )

    has_next_page = (page_size > 0) & paging.has_more(page, page_size)
    numbered_url = F.when(
        has_next_page, bind_once(requested_page() + 1, build_numbered_url)
    )
    cursor_url = bind_once(cursor, build_cursor_url)
    pagination_type = F.col("pagination_type")
    is_odata = F.col("offset_mode") == "ODATA_PAGINATION"
    link = F.when(
        is_odata, paging.extract_link(page, F.col("next_link_field"))
    ).otherwise(get_link_url(F.col("response_headers")))
    link_url = bind_once(link, lambda next_link: urls.resolve_link(next_link, url))
    next_url = (
        F.when(is_odata | (pagination_type == "LINK_HEADER"), link_url)
        .when(pagination_type.isin(*NUMBERED_PAGINATION_TYPES), numbered_url)
        .when(
            (pagination_type == "CURSOR")
            | (F.col("offset_mode") == "CURSOR_PAGINATION"),
            cursor_url,
        )
    )
    return with_non_inlined_column(pages_df, "next_url", next_url)


def requested_page() -> Column:
    """Return the zero-based page number requested by an offset or page URL, defaulting to 0."""
    uses_offset = F.col("pagination_type") == "OFFSET_LIMIT"

    def to_page_number(value: Column) -> Column:
        return F.when(
            value > 0,
            F.when(uses_offset, floor_div(value, F.col("page_size"))).otherwise(
                value - 1
            ),
        )

    return F.coalesce(
        bind_once(_page_parameter(), to_page_number).try_cast("int"), F.lit(0)
    ).cast("bigint")


def build_page_url(
    url: Column, page_no: Column, resolve_name: Callable[[str], Column] = F.lit
) -> Column:
    """Rewrite a URL's offset or page parameters to request the given zero-based page."""
    page_size = F.col("page_size").cast("bigint")
    offset_url, page_url = (
        urls.with_query_params(
            url, [(resolve_name(name), params[name]) for name in params], list(params)
        )
        for params in (
            {"offset": page_no * page_size, "limit": page_size},
            {"page": page_no + 1, "size": page_size},
        )
    )
    return F.when(F.col("pagination_type") == "OFFSET_LIMIT", offset_url).otherwise(
        page_url
    )


def _resolve_parameter_name(parameter: str) -> Column:
    name = F.col(f"{parameter}_param")
    return F.when(is_blank(name), parameter).otherwise(name)


def _page_parameter() -> Column:
    name = F.when(F.col("pagination_type") == "OFFSET_LIMIT", "offset").otherwise(
        "page"
    )
    return bind_once(urls.query_param(F.col("request_url"), name), to_integer)


def _cursor_at_pointer() -> Column:
    path = paths.parse_pointer_column(F.col("next_page_pointer"))
    return bind_once(path, lambda steps: null_if_empty(body().at(steps).text))


def _filter_by_pagination_type(configs: DataFrame, pagination_type: str) -> DataFrame:
    return configs.filter(F.col("pagination_type") == pagination_type)


def _get_numbered_pages(responses: DataFrame, configs: DataFrame) -> DataFrame:
    """Return numbered pages with `page_no`, null unless the URL requests a page below the cap."""
    page_size = F.col("page_size")
    uses_offset = F.col("pagination_type") == "OFFSET_LIMIT"
    numbered_configs = configs.filter(
        F.col("pagination_type").isin(*NUMBERED_PAGINATION_TYPES) & (page_size > 0)
    )

    def to_page_number(value: Column) -> Column:
        page_no = (
            F.when(value < 0, None)
            .when(~uses_offset, value - 1)
            .when(value % page_size == 0, floor_div(value, page_size))
        )
        return F.when(
            (page_no >= 0) & (page_no < F.col("max_pages")), page_no.cast("int")
        )

    return with_non_inlined_column(
        pages(responses, numbered_configs),
        "page_no",
        bind_once(_page_parameter(), to_page_number),
    )


def _walk_pages(
    page_nodes: DataFrame,
    is_start_candidate: Column,
    responses: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    page = F.struct(
        *PAGE_ORDER,
        "successor",
        "max_pages",
        is_start_candidate.alias("may_start"),
        *extra_columns,
    )
    links = (
        page_nodes.select(*RUN_KEY, "node", page.alias("page"))
        .groupBy(*RUN_KEY, "node")
        .agg(F.min("page").alias("page"))
        .select(*RUN_KEY, "node", "page.*")
        .withColumn("start_rank", F.when(F.col("may_start"), F.struct(*PAGE_ORDER)))
    )
    return walk_chains(
        links,
        RUN_KEY,
        HotKeys.find(responses, RUN_KEY, at_most=MAX_IN_MEMORY_CHAIN_LENGTH),
    )


def _apply_page_cap(reachable_pages: DataFrame, successor_alias: str) -> DataFrame:
    hop = F.col("hop")
    page_cap = F.greatest("max_pages", F.lit(1))
    stop_reason = (
        F.when(F.isnull("successor"), "END")
        .when(hop + 1 == page_cap, "CAP")
        .otherwise(F.col("ending"))
    )
    return reachable_pages.filter(hop < page_cap).select(
        *RUN_KEY,
        hop.cast("int"),
        "response_id",
        F.col("successor").alias(successor_alias),
        stop_reason.alias("stop_reason"),
    )
