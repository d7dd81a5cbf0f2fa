"""Test helpers for building small tables and comparing results."""

import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import datetime
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from hireloom.operators import skew
from hireloom.queries.definitions import load_query_sql
from hireloom.sources.tables import SCHEMAS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": _TIMESTAMP_TYPE,
    "array<string>": pa.list_(pa.string()),
    "tokens": pa.struct({"prompt_tokens": pa.int32(), "output_tokens": pa.int32()}),
    "ratings": pa.list_(
        pa.struct({"category": pa.string(), "probability": pa.string()})
    ),
}


def force_hot_key_splitting(enabled: bool = True):
    """Return a context manager that treats any key with a large share of rows as hot, regardless of table size."""
    return (
        mock.patch.multiple(skew, SMALL_GROUP_ROWS=0, MIN_SLICE_ROWS=1)
        if enabled
        else nullcontext()
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling omitted columns with null."""
    ddl = SCHEMAS[name].split(", tokens struct")[0]
    if name == "model_calls":
        ddl += ", tokens tokens, safety ratings"
    schema = [
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, ddl.split(", "))
    ]
    return pa.Table.from_pylist(rows, pa.schema(schema))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(make_arrow_table(name, rows), temp_path)
    temp_path.rename(path)


class Tables(dict):
    """The Parquet tables in a folder, lazily loaded as lists of dicts."""

    def __init__(self, folder):
        self.folder = folder

    @classmethod
    @cache
    def of(cls, folder) -> "Tables":
        return cls(folder)

    def __missing__(self, name: str) -> list[dict]:
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )


def run_duckdb_query(folder, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_reference_query(folder, name: str) -> list[dict]:
    return run_duckdb_query(folder, load_query_sql(name))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    rows = records(df.select(*columns) if columns else df)
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is None, v) for v in row],
    )


def assert_df_equal(actual_df: DataFrame, expected) -> None:
    assert_rows_equal(records(actual_df), expected)


def assert_rows_equal(actual, expected) -> None:
    """Assert that both inputs have the same rows and column names, ignoring order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.timestamp()
    return float(f"{value:.10g}") if isinstance(value, float) else value


def list_part_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def get_published_folder(folder) -> Path:
    """Return the folder of the latest committed version of an export."""
    return max(Path(folder).glob("version-*/_SUCCESS")).parent


def get_batch_files(folder) -> dict[int, Path]:
    """Return a JSON export's files keyed by batch number, failing on any other non-hidden file."""
    files = get_published_folder(folder).glob("[!._]*")
    return dict(
        sorted(
            (int(re.fullmatch(r"batch_([0-9]+)\.json", path.name)[1]), path)
            for path in files
        )
    )


@contextmanager
def measured(spark) -> Iterator[Counter]:
    """Collect metrics for the Spark jobs run inside the context, using a dedicated event log.

    On exit, the counter holds the number of `jobs`, the `rows` read from storage, `shuffled_bytes`,
    `largest_input` (the largest shuffle read by a task, in bytes) and `largest_result` (the largest
    task result sent to the driver, in bytes).
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = list(
            map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        )
    metrics["jobs"] = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    for task_metrics in filter(None, (event.get("Task Metrics") for event in events)):
        metrics["rows"] += task_metrics["Input Metrics"]["Records Read"]
        metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
            "Shuffle Bytes Written"
        ]
        metrics["largest_input"] = max(
            metrics["largest_input"],
            task_metrics["Shuffle Read Metrics"]["Local Bytes Read"],
        )
        metrics["largest_result"] = max(
            metrics["largest_result"], task_metrics["Result Size"]
        )
    assert metrics["jobs"]


def read_exported_records(folder) -> list[dict]:
    return [
        row
        for path in get_batch_files(folder).values()
        for row in json.loads(path.read_bytes())
    ]
