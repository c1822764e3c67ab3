"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "doc_rank",
    "doc_hash",
    "key_hash",
    "spans",
    "kept",
    "score",
    "bucket",
    "fingerprint",
    "shard",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, duplicate, non-ASCII and very long texts, with null, duplicate and negative IDs."""
    shared_text = generate_text(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, f"{generate_text(2, 40)} {shared_text}\n\n{generate_text(3, 40)}"),
        (-7, shared_text.replace(" ", " \n", 9) + " Été ÉTÉ 日本語 \x1c\x00 🙂"),
        (8, generate_text(4, 90)),
        (8, generate_text(4, 90)),
        (8, generate_text(5, 90)),
        (None, f"{generate_text(6, 30)} {shared_text}"),
        (None, None),
        (
            9,
            f"{generate_text(7, 30_000)} {shared_text} {generate_text(8, 30_000)} {generate_text(7, 300)}",
        ),
        (10, "x" * 70_000),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return (
        spark.createDataFrame(arrow_table)
        .coalesce(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return table(spark, documents, "doc_id long, text string")


def read_sample_rows(
    data_dir: str, table_name: str = "documents", *columns: str
) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns or ["doc_id", "text"])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))
