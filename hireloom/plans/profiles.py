"""Company profile extraction, CSV export, incremental upserts and change history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from hireloom.functions.text import has_text, null_to_empty
from hireloom.operators.extraction import Field, extract_profiles, match_fields
from hireloom.operators.fetch_log import (
    FETCH_ORDER,
    get_latest_profiles,
    get_successful_fetches,
    disable_broadcast,
)
from hireloom.operators.listings import (
    deduplicate_links,
    explode_kept_entries,
    paginate,
)
from hireloom.operators.ordered import OrderedGroups, lead, group_sum, lag, row_number
from hireloom.operators.ranking import latest_per_group
from hireloom.operators.skew import skew_join, sample_key_distribution
from hireloom.plans.directory import LIST_HEADERS
from hireloom.runtime import checkpoint, store, run_concurrently
from hireloom.sources.csv_files import read_csv, write_csv
from hireloom.sources.keyed_table import KeyedTable

_SEARCH_LIST_HEADERS = {
    **LIST_HEADERS,
    "search_id": "search_id",
    "crawl_id": "crawl_id",
}


def get_field_matches(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return the `matches` count, `value` and (if multi-valued) `items` per successful fetch and field."""
    field_structs = (
        struct(
            lit(field.name).alias("field"),
            size(field.name).alias("matches"),
            field.value().alias("value"),
            (field.items() if field.multi else lit(None).cast("array<string>")).alias(
                "items"
            ),
        )
        for field in fields
    )
    matched = (
        match_fields(get_successful_fetches(fetches), fields)
        .drop("url", "fetched_at")
        .distinct()
    )
    return matched.select("fetch_id", inline(array(*field_structs)))


def join_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Left join `links` to `pages` on url, adding a rejection `reason` to unmatched or malformed links."""
    reason = when(has_text("url"), "no good fetch").otherwise("no link")
    reason = when(isnull("fetch_id"), reason)
    joined = skew_join(links, disable_broadcast(pages), ["url"], ["link_id"], "left")
    return joined.withColumn(
        "reason", coalesce("fault", reason) if "fault" in links.columns else reason
    )


def split_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows by `reason`, checkpointing so it is computed only once."""
    df = checkpoint(df)
    return df.filter(isnull("reason")).drop("reason"), df.filter(isnotnull("reason"))


def export_company_profiles(
    links: DataFrame, fetches: DataFrame, fields: Sequence[Field], output: str
) -> DataFrame:
    """Export the profile of each listed company as CSV to `profiles`, in link order.

    `links` has `link_id`, `url`, `name` and any passthrough columns. Links without a current page,
    and those flagged with a `fault` when read from CSV, are written to `rejected`. Each page is
    parsed only once, even if several links share it.
    """
    links = links.withColumn("name", null_to_empty("name"))
    passthrough_cols = links.drop("fault").columns
    pages = get_latest_profiles(fetches, fields, links.select("url").distinct())
    profiles, rejected = split_rejected(join_pages(links, pages))
    run_concurrently(
        links.sparkSession,
        lambda: write_csv(
            profiles, f"{output}/profiles", profile_headers(fields), ["link_id"]
        ),
        lambda: store(
            rejected.select(*passthrough_cols, "reason"), f"{output}/rejected"
        ),
    )
    return profiles.select(*passthrough_cols, *(field.name for field in fields))


def profile_headers(fields: Sequence[Field]) -> Mapping[str, str]:
    """Map the columns of a profile export to their CSV headers."""
    return {
        "name": LIST_HEADERS["name"],
        **{f.name: f.header or f.name for f in fields},
    }


def write_search_lists(crawls: DataFrame, pages: DataFrame, folder: str) -> None:
    """Export the distinct companies from each saved search's latest crawl as CSV."""
    crawl_runs = crawls.select("search_id", "started_at", "crawl_id")
    latest_crawls = latest_per_group(
        crawl_runs, ["search_id"], ["started_at", "crawl_id"]
    ).drop("started_at")
    key_dist = sample_key_distribution(pages, ["crawl_id"])
    latest_pages = key_dist.join(pages, latest_crawls, ["page_id"], "left_semi")
    links = key_dist.join(
        deduplicate_links(explode_kept_entries(paginate(latest_pages, scan=pages))),
        latest_crawls,
        ["url"],
    )
    write_csv(checkpoint(links), folder, _SEARCH_LIST_HEADERS, ["search_id", "row_no"])


def export_search_list_profiles(
    folder: str, fetches: DataFrame, fields: Sequence[Field], output: str
) -> DataFrame:
    """Export profiles for the CSV lists in `folder`, the only input needed from the first stage."""
    links = read_csv(fetches.sparkSession, folder, _SEARCH_LIST_HEADERS).select(
        col("search_id").try_cast("bigint"),
        null_to_empty("url").alias("url"),
        col("crawl_id").try_cast("bigint"),
        "name",
        col("row_no").alias("link_id"),
        "fault",
    )
    return export_company_profiles(checkpoint(links), fetches, fields, output).drop(
        "link_id"
    )


def crawl_to_profiles(
    crawls: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    fields: Sequence[Field],
    output: str,
) -> DataFrame:
    """Run both stages: write CSV lists to `links` from the result pages, then export their profiles."""
    write_search_lists(crawls, pages, f"{output}/links")
    return export_search_list_profiles(f"{output}/links", fetches, fields, output)


def build_change_history(
    fetches: DataFrame, fields: Sequence[Field], output: str
) -> DataFrame:
    """Write each version of each company field to `history`, with its validity period and fetch count.

    Empty values do not count as changes, since login pages and broken layouts also produce them.
    """
    url_groups = OrderedGroups(fetches, ["url"], FETCH_ORDER)
    values = (
        extract_profiles(get_successful_fetches(fetches), fields)
        .distinct()
        .unpivot(
            ["url", *FETCH_ORDER], [field.name for field in fields], "field", "value"
        )
        .filter(col("value") != "")
    )
    values = url_groups.annotate(
        values,
        also_by=["field"],
        before=lag(col("value")),
        place=row_number(),
        total=group_sum(lit(1)),
    )
    versions = url_groups.annotate(
        values.filter(~col("value").eqNullSafe(col("before"))).drop("before"),
        also_by=["field"],
        version_no=row_number(),
        ended=lead(struct("place", "fetched_at")),
    )
    history = versions.select(
        "url",
        "field",
        col("version_no").cast("int"),
        "value",
        col("fetched_at").alias("valid_from"),
        col("ended.fetched_at").alias("valid_to"),
        (coalesce("ended.place", col("total") + 1) - col("place")).alias("fetches"),
    )
    return store(history, f"{output}/history")


class StoredProfiles:
    """A table holding the latest non-empty value of each field for each company.

    Each value is stored with its fetch timestamp and ID, so a merge is a per-field max:
    late-arriving or replayed batches cannot overwrite newer values.
    """

    def __init__(self, spark: SparkSession, folder: str, fields: Sequence[Field]):
        self._fields = fields
        self._names = [field.name for field in fields]
        versioned_type = (
            "struct<fetched_at: timestamp, fetch_id: bigint, value: string>"
        )
        fields_ddl = ", ".join(f"`{name}` {versioned_type}" for name in self._names)
        self._table = KeyedTable(
            spark,
            folder,
            f"url string, last_fetched_at timestamp, {fields_ddl}",
            ["url"],
        )

    def merge(self, fetches: DataFrame) -> None:
        """Upsert the profiles extracted from a batch of fetches."""
        versioned_cols = (
            when(col(name) != "", struct(*FETCH_ORDER, col(name).alias("value"))).alias(
                name
            )
            for name in self._names
        )
        updates = extract_profiles(
            get_successful_fetches(fetches), self._fields
        ).select("url", col("fetched_at").alias("last_fetched_at"), *versioned_cols)
        existing = self._table.read(only=fetches.select("url").distinct())
        latest_aggs = (
            F.max(name).alias(name) for name in ("last_fetched_at", *self._names)
        )
        self._table.upsert(
            updates.unionByName(existing).groupBy("url").agg(*latest_aggs)
        )

    def read(self) -> DataFrame:
        """Return the current profiles, with an empty string for fields that were never populated."""
        value_cols = (
            null_to_empty(col(name)["value"]).alias(name) for name in self._names
        )
        return self._table.read().select("url", "last_fetched_at", *value_cols)
