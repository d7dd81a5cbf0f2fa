"""Salary, keyword and selector health reports over the crawled profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from hireloom.functions.dates import utc_week
from hireloom.functions.figures import amount_won, headcount
from hireloom.functions.text import null_to_empty, words
from hireloom.operators.extraction import (
    Field,
    extract_profiles,
    is_blank_profile,
    match_fields,
    select_fields,
)
from hireloom.operators.fetch_log import (
    get_latest_pages,
    get_latest_profiles,
    get_successful_fetches,
)
from hireloom.operators.ordered import OrderedGroups, group_sum, sum_before
from hireloom.operators.ranking import top_n_per_group
from hireloom.operators.skew import skew_join
from hireloom.runtime import checkpoint, observe_row_count

AMOUNT_FIELDS = (
    "entry_salary",
    "average_salary",
    "revenue_separate",
    "revenue_consolidated",
)


def parse_profile_amounts(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each company's amounts in won and its headcount, and count non-empty values that fail to parse."""
    numeric_columns = {name: f"{name}_won" for name in AMOUNT_FIELDS} | {
        "employees": "headcount"
    }
    parsed = get_latest_profiles(
        fetches, select_fields(fields, *numeric_columns)
    ).select(
        "*",
        *(amount_won(name).alias(numeric_columns[name]) for name in AMOUNT_FIELDS),
        headcount("employees").alias("headcount"),
    )
    unparsed_count = sum(
        ((col(raw) != "") & isnull(numeric)).cast("int")
        for raw, numeric in numeric_columns.items()
    )
    return parsed.select(
        "url", *numeric_columns.values(), unparsed_count.alias("unparsed")
    ).withColumnRenamed("headcount", "employees")


def compute_salary_benchmarks(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute mean and exact median salary per category and company type; an empty key marks a rollup row.

    Medians come from cumulative counts over a histogram, which avoids collecting each group's values.
    """
    group_columns = ["category", "company_type"]
    salary_columns = ["average_salary", "entry_salary"]
    histogram = (
        get_latest_profiles(
            fetches, select_fields(fields, *group_columns, *salary_columns)
        )
        .filter((col("category") != "") & (col("company_type") != ""))
        .unpivot(group_columns, salary_columns, "salary", "shown")
        .withColumn("won", coalesce(amount_won("shown"), lit(-1)))
        .groupingSets(
            [[*group_columns[:n], "salary", "won"] for n in (2, 1, 0)],
            *group_columns,
            "salary",
            "won",
        )
        .count()
        .fillna("", group_columns)
    )
    histogram = checkpoint(histogram)
    valid_count = when(col("won") >= 0, col("count")).otherwise(0)
    cumulative_counts = OrderedGroups(
        histogram, [*group_columns, "salary"], ["won"]
    ).annotate(
        histogram,
        stored=True,
        below=sum_before(valid_count),
        total=group_sum(valid_count),
    )

    def median(salary_column: str) -> Column:
        midpoint = col("total") / 2
        is_median_bin = (
            (valid_count > 0)
            & (col("below") <= midpoint)
            & (col("below") + valid_count >= midpoint)
        )
        return avg(when(is_median_bin & (col("salary") == salary_column), col("won")))

    def sum_for_average_salary(value: Column) -> Column:
        return F.sum(when(col("salary") == "average_salary", value))

    total_won = sum_for_average_salary(
        col("won").cast("decimal(19,0)") * valid_count
    ).cast("double")
    return cumulative_counts.groupBy(*group_columns).agg(
        sum_for_average_salary(col("count")).alias("companies"),
        sum_for_average_salary(valid_count).alias("with_salary"),
        try_divide(total_won, sum_for_average_salary(valid_count)).alias("mean_won"),
        median("average_salary").alias("median_won"),
        median("entry_salary").alias("entry_median_won"),
    )


def rank_top_employers(
    fetches: DataFrame, fields: Sequence[Field], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` companies by entry salary in each city, breaking ties by ascending URL."""
    address_parts = words("address")
    companies = get_latest_profiles(
        fetches, select_fields(fields, "address", "category", "entry_salary")
    ).select(
        get(address_parts, 0).alias("province"),
        get(address_parts, 1).alias("city"),
        "url",
        "category",
        amount_won("entry_salary").alias("entry_salary_won"),
    )
    order_by = [desc("entry_salary_won"), "url"]
    return top_n_per_group(
        companies.dropna(), ["province", "city"], order_by, top_n, "place"
    ).select("province", "city", "place", "url", "category", "entry_salary_won")


def compute_keyword_lift(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute the company count, share of the category and lift over all categories per category and keyword."""
    category_field, keywords_field = select_fields(fields, "category", "keywords")
    companies = match_fields(
        get_latest_pages(fetches), [category_field, keywords_field]
    ).select(
        null_to_empty(category_field.value()).alias("category"),
        array_distinct(keywords_field.items()).alias("keywords"),
    )
    companies, get_company_count = observe_row_count(
        companies.filter(col("category") != "")
    )
    companies = checkpoint(companies)
    pairs = companies.select("category", explode("keywords").alias("keyword"))
    pairs = pairs.groupBy("category", "keyword").agg(count("*").alias("companies"))
    # Each window partition has at most one row per category, so common keywords cause no skew.
    pairs = pairs.withColumn(
        "everywhere", F.sum("companies").over(Window.partitionBy("keyword"))
    )
    category_counts = companies.groupBy("category").agg(count("*").alias("in_category"))
    share = col("companies") / col("in_category")
    lift = try_divide(share, try_divide("everywhere", lit(get_company_count())))
    return skew_join(
        pairs, category_counts, ["category"], ["keyword"], guide=companies
    ).select(
        "category", "keyword", "companies", share.alias("share"), lift.alias("lift")
    )


def find_frequent_keywords(
    fetches: DataFrame, fields: Sequence[Field], share: float = 0.01
) -> DataFrame:
    """Return the keywords used by at least `share` of all companies, with exact counts."""
    [keywords_field] = select_fields(fields, "keywords")
    pages = match_fields(get_latest_pages(fetches), [keywords_field])
    pages, get_company_count = observe_row_count(
        pages.select(array_distinct(keywords_field.items()).alias("keywords"))
    )
    exploded_keywords = checkpoint(pages).select(explode("keywords").alias("keyword"))
    keyword_counts = exploded_keywords.groupBy("keyword").agg(
        count("*").alias("companies")
    )
    total_companies = lit(get_company_count()).cast("bigint")
    return keyword_counts.filter(
        col("companies") / total_companies >= share
    ).withColumn("total_companies", total_companies)


def compute_selector_health(fetches: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute each field's weekly fill rate over non-blank pages, along with the previous week's rate.

    An expired session shows up in `blank_pages`, and a site redesign as a drop from `previous_rate`.
    """
    field_names = [field.name for field in fields]
    pages = extract_profiles(get_successful_fetches(fetches), fields).select(
        "fetch_id",
        utc_week("fetched_at").alias("week_start"),
        is_blank_profile(fields).alias("blank_pages"),
        *((col(name) != "").alias(name) for name in field_names),
    )
    previous_week_window = (
        Window.partitionBy("field")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        pages.distinct()
        .groupBy("week_start")
        .agg(
            count("*").alias("pages"),
            *(count_if(name).alias(name) for name in ("blank_pages", *field_names)),
        )
        .unpivot(["week_start", "pages", "blank_pages"], field_names, "field", "filled")
        .select("week_start", "field", "pages", "blank_pages", "filled")
        .withColumn(
            "fill_rate", try_divide("filled", col("pages") - col("blank_pages"))
        )
        .withColumn("previous_rate", F.max("fill_rate").over(previous_week_window))
    )
