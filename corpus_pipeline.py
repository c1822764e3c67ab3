"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's full output and ``sf_dir`` contains
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their
names. Texts are never truncated, ids may be null or duplicated, and empty input produces empty output.

``spark-submit corpus_pipeline.py FOLDER OUT`` writes the cleaned documents and their token sequences. With
``--work``, each stage is checkpointed, and rerunning the command resumes after the last completed stage.
"""

import argparse
import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendmatch.llm import queries
from spendmatch.llm.decontamination import remove_contaminated_documents
from spendmatch.llm.packing import balance_steps
from spendmatch.llm.simhash import remove_near_duplicates
from spendmatch.llm.substring_dedup import remove_duplicate_word_spans
from spendmatch.llm.toxicity import remove_toxic_documents
from spendmatch.session import build_session
from spendmatch.sources.folders import Location
from spendmatch.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    write_and_read_back,
)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on confirmed toxic examples. If there are no examples, keep all."""
    model = queries.train_toxicity_with_holdout(
        docs, queries.read_corpus_table(spark, sf_dir, "labels")
    )
    return remove_toxic_documents(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence. Drop documents that have all their words removed."""
    return remove_duplicate_word_spans(
        docs,
        min_words=20,
        length_column="n_chars" if "n_chars" in docs.columns else None,
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return remove_contaminated_documents(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its sequence position. Null or empty text yields only an end token."""
    return queries.build_packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_copied_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def _load_or_run_stage(
    spark: SparkSession, docs: DataFrame, sf_dir: str, stage: Stage, work: str
) -> DataFrame:
    """Read a stage's output from ``work``, running the stage first unless ``<name>.json`` marks it as complete.

    Each attempt writes to a new directory, so an interrupted run cannot corrupt existing output. The stage's scratch
    tables are deleted when it ends.
    """
    name, transform = stage
    work_dir = Location(spark, work)
    manifest_name = f"{name}.json"
    source_uri = Location(spark, sf_dir).uri
    if not work_dir.holds(manifest_name):
        attempt_dir = f"{name}-{uuid4().hex[:8]}"
        with scratch_scope():
            row_count = write_and_read_back(
                transform(spark, docs, sf_dir), f"{work}/{attempt_dir}"
            ).count()
        work_dir.publish(
            manifest_name,
            json.dumps({"source": source_uri, "table": attempt_dir, "rows": row_count}),
        )
    manifest = json.loads((work_dir / manifest_name).read_text())
    if manifest["source"] != source_uri:
        raise ValueError(
            f"{work} holds the stages of another corpus, {manifest['source']}"
        )
    return spark.read.parquet(f"{work}/{manifest['table']}")


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage], work: str | None = None
) -> DataFrame:
    docs = queries.read_corpus_table(spark, sf_dir)
    work = work or create_scratch_dir(spark, "stages")
    for stage in stages:
        docs = _load_or_run_stage(spark, docs, sf_dir, stage, work)
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def write_training_data(
    spark: SparkSession,
    sf_dir: str,
    out: str,
    workers: int = 8,
    work: str | None = None,
) -> None:
    """Write the cleaned ``documents`` and their token id ``sequences`` under ``out``.

    Sequences are partitioned by tier, with training steps balanced across ``workers``. Existing output is never
    overwritten. If ``work`` is set, stages are checkpointed there and completed stages are skipped. Use a new
    ``work`` directory whenever the input tables change.
    """
    if existing_tables := {"documents", "sequences"}.intersection(
        Location(spark, out).names()
    ):
        raise FileExistsError(
            f"{out} already has {' and '.join(sorted(existing_tables))}"
        )
    docs = _run_stages(spark, sf_dir, STAGES[:-1], work)
    sequences = balance_steps(queries.build_training_sequences(docs), workers=workers)
    docs.write.parquet(f"{out}/documents")
    sequences.write.partitionBy("tier").parquet(f"{out}/sequences")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("out", help="gets the new tables documents and sequences")
    parser.add_argument(
        "--workers", type=int, default=8, help="how many workers share a training step"
    )
    parser.add_argument(
        "--work",
        help="keeps each stage's result, so that a restart skips the finished stages",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    write_training_data(
        build_session(args.master), args.folder, args.out, args.workers, args.work
    )


if __name__ == "__main__":
    main()
