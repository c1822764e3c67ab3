"""Document keys and helpers for joining results back to their source rows."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Ids may be null or duplicated, so the document key is derived from both id and text. Neither key column
# is ever null, and sorting by both defines the corpus order.
DOC_KEY = ["doc_rank", "doc_hash"]
DOC_KEY_SCHEMA = "doc_rank long, doc_hash long"
NULL_ID_RANK = 2**63 - 1

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since each batch has several copies in off-heap memory."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _key_columns() -> list[Column]:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return [rank.alias("doc_rank"), F.xxhash64(rank, text_bytes()).alias("doc_hash")]


def to_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the key and binary ``text`` for Python tasks. Drop other columns to avoid name collisions."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        *_key_columns(),
        text_bytes().alias("text"),
        *extra_cols
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Add the key and nest the input columns in ``row`` to avoid name collisions; ``select("row.*")`` restores them."""
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
