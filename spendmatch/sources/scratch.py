"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendmatch.session import get_checkpoint_dir
from spendmatch.sources.folders import TemporaryFolder

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[ExitStack | None] = ContextVar(
    "scoped_folders", default=None
)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under ``spark.checkpoint.dir``, kept until the scratch scope or application ends."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), purpose)
    if scope := _scoped_folders.get():
        scope.callback(temp_dir.discard)
    return temp_dir.text


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scoped_folders.reset, _scoped_folders.set(scope))
        yield


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to Parquet and read them back, letting Spark clean up the now redundant shuffle files immediately."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and freezes non-deterministic values. It also gives the optimizer accurate
    size statistics, so the result is broadcast when it is small and shuffled otherwise.
    """
    return write_and_read_back(
        rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows"
    )


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table on exit. Intended for large, short-lived results."""
    temp_dir = TemporaryFolder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession), purpose
    )
    try:
        yield write_and_read_back(rows, f"{temp_dir.text}/rows")
    finally:
        temp_dir.discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across several writes and unpersist them on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
