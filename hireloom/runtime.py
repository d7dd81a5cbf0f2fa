"""Spark session utilities: shared scratch storage, staging tables and shipping code to workers."""

import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from importlib import resources
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from hireloom.sources import filesystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_WHOLE_STAGE_CODEGEN = "spark.sql.codegen.wholeStage"
_ARROW_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

_shipped_app_ids: set[str] = set()
_registered_sources: WeakKeyDictionary[SparkSession, set[type[DataSource]]] = (
    WeakKeyDictionary()
)
_ship_lock = threading.Lock()
_scoped_temp_folders: ContextVar[list[filesystem.TemporaryFolder]] = ContextVar(
    "made_in_scope"
)


def build_session(name: str = "hireloom") -> SparkSession:
    """Build a session for the CLI; the master and resource settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="hireloom-")
        filesystem.remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/hireloom/{label}-{uuid.uuid4().hex}"


def create_temporary_folder(
    spark: SparkSession, label: str
) -> filesystem.TemporaryFolder:
    """Create a shared temporary folder, removed when its `scratch_scope` (if any) or the application ends."""
    folder = filesystem.TemporaryFolder(
        spark, f"{shared_folder(spark)}/hireloom", label
    )
    _scoped_temp_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the staging tables and temporary folders created in this context on exit, even on error.

    Data needed afterwards must be persisted elsewhere. Steps started by `run_concurrently` inherit
    the caller's scope; other threads do not.
    """
    temp_folders: list[filesystem.TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        spark.sparkContext.defaultParallelism,
        int(configured) if configured.isdigit() else 1,
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` to `folder` as Parquet and read it back."""
    rows.write.mode("overwrite").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal(folder)
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a staging table, kept until its `scratch_scope` (if any) or the application ends.

    Unlike a checkpoint, the table has size statistics for join planning and supports data skipping.
    """
    return store(rows, create_temporary_folder(rows.sparkSession, "stage").path)


def stage_sequentially(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, staging each result as the next step's input, and return the last result.

    Once a step's result is written, its own staging tables and the previous result are removed. The
    shared folder therefore holds at most two results plus the intermediate tables of one step.
    """
    previous_folder = None
    for step in steps:
        result_folder = create_temporary_folder(rows.sparkSession, "stage")
        with scratch_scope():
            rows = store(step(rows), result_folder.path)
        if previous_folder:
            previous_folder.remove()
        previous_folder = result_folder
    return rows


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, so large shuffle files are deleted once a result is written.

    Otherwise they stay on executor disks until garbage collection happens to run on the driver.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def disable_whole_stage_codegen(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable whole-stage codegen, so executors compile very long expressions as small methods.

    Otherwise the driver compiles them as one method, which can take hundreds of megabytes.
    """
    return _override_conf(spark, _WHOLE_STAGE_CODEGEN, "false")


def single_row_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to one row, for processing multi-megabyte rows in Python.

    Otherwise each task holds several copies of a full Arrow batch, in the JVM and its Python worker.
    """
    return _override_conf(spark, _ARROW_BATCH_ROWS, "1")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def observe_row_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Count rows during a write, avoiding a separate pass over the data.

    Returns the DataFrame to write and a function that returns the count once the write completes.
    """
    observation = Observation()
    count_expr = count("*") if condition is None else count_if(condition)
    return (
        rows.observe(observation, count_expr.alias("rows")),
        lambda: observation.get["rows"],
    )


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Stage `rows` and return the staged DataFrame with its row count."""
    rows, get_row_count = observe_row_count(rows)
    return stage(rows), get_row_count()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers that do not have it installed.

    As with `--py-files`, Spark distributes the archive to every executor, including replacements,
    and removes it when the application ends.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_app_ids:
            archive_path = Path(
                SparkFiles.getRootDirectory(),
                "outgoing",
                f"hireloom-{uuid.uuid4().hex}.zip",
            )
            archive_path.parent.mkdir(exist_ok=True)
            _zip_package(archive_path)
            sc.addPyFile(str(archive_path))
            _shipped_app_ids.add(sc.applicationId)


def register_source(spark: SparkSession, source: type[DataSource]) -> bool:
    """Register a data source for use by the calling thread; return True if it is new to the session."""
    ship_package(spark)
    # Spark resolves Python data sources through the thread's active session, and a new thread may have none.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _ship_lock:
        if is_new := source not in _registered_sources.setdefault(spark, set()):
            spark.dataSource.register(source)
            _registered_sources[spark].add(source)
    return is_new


def _zip_package(target: Path) -> None:
    with zipfile.ZipFile(target, "w") as archive:
        pending = [(__package__, resources.files(__package__))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
