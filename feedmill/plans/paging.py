"""Jobs that audit each run's pagination and identify fetched and missing pages."""

from pyspark.sql import DataFrame, SparkSession

from feedmill.operators import extraction, paging
from feedmill.session import resolve_output_dir
from feedmill.sinks.tables import publish
from feedmill.sources.tables import CONFIGS, RESPONSES, read_configs_with_options


def counted_page_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each run's numbered pages in order until the last page, a gap or the page limit."""
    return paging.get_contiguous_pages(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def cursor_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each run's pages by cursor, and report where and why pagination stops."""
    return paging.walk_cursor_pages(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def link_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each run's pages by Link header, and report where and why pagination stops."""
    return paging.walk_link_header_pages(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def odata_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each OData run's chain of next links ends in a delta link."""
    return paging.walk_odata_pages(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def odata_next_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link type, token and next request path for each OData page."""
    apis = paging.filter_odata_apis(CONFIGS.read(spark, data_dir))
    pages_with_links = paging.with_odata_links(
        extraction.pages(RESPONSES.read(spark, data_dir), apis)
    )
    links = pages_with_links.select(
        "response_id", "api_id", "link", "link_type", "token", "next_path"
    )
    return links.distinct()


def next_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's next URL for any pagination mode, omitting final pages."""
    configs = read_configs_with_options(spark, data_dir)
    pages = extraction.pages(RESPONSES.read(spark, data_dir), configs)
    return (
        paging.with_next_url(pages)
        .select("response_id", *paging.RUN_KEY, "next_url")
        .dropna()
        .distinct()
    )


def page_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's cursor, has-more flag and total count using common field names."""
    return paging.extract_pagination_fields(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def pagination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise page sizes, timing, retries and any unresolved error for each API."""
    return paging.compute_paging_statistics(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def pagination_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of each run with numbered pages against the total its API returned."""
    return paging.progress(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )


def missing_page_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the URL of every missing numbered page to `requests` for backfilling."""
    missing_pages = paging.find_missing_pages(
        RESPONSES.read(spark, data_dir), CONFIGS.read(spark, data_dir)
    )
    return publish(missing_pages, f"{resolve_output_dir(spark, output_dir)}/requests")
