"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row rank batch shard slot score features prediction start end ids part file size count "
    "label fold findings candidate gaps host rule turns place cell distance group id"
).split()

LONG_TEXT = " ".join(f"w{i % 7919}x{i % 13}" for i in range(60_000))
EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "Solo"),
    (903, "Solo"),
    (904, "an earlier text"),
    (904, "the later text"),
    (905, LONG_TEXT),
    (906, "x" * 5000 + " 한글\u00a0낱말 É\x00 😀"),
    (-7, "solo"),
    (None, "a row without an id"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in [*CLASHING_COLUMNS, "a.b"]})


def documents(spark, rows: list[tuple], key: str = "doc_id") -> DataFrame:
    """Create a DataFrame of ids and texts, with extra columns to expose column name collisions."""
    columns = {key: pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    return with_clashing_columns(spark.createDataFrame(pa.table(columns)))


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the expected text for each non-null id, deduplicated and sorted by id."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def make_random_words(
    rng: random.Random, count: int, vocabulary: int = 2000, prefix: str = "w"
) -> list[str]:
    return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(count)]


def read_sample_columns(data_dir, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
