import shutil
from array import array
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendmatch.llm.queries import END_ID, TOKENIZER
from spendmatch.llm.tokenizer import read_tokenizer
from spendmatch.sources.scratch import materialize
from tests.llm.corpus import (
    make_edge_case_documents,
    make_documents_df,
    generate_text,
    table,
)

BENCHMARK_ITEM = generate_text(5000, 18)
PASSAGE = generate_text(5001, 60)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_df(spark, []),
        "labels": table(
            spark,
            [(n, int(n % 5 == 0)) for n in range(100, 300)],
            "doc_id long, toxic int",
        ),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, data_dir):
    # "grobnak" is a synthetic insult.
    documents = [
        (n, generate_text(n, 50) + ("" if n % 5 else " grobnak" * 3))
        for n in range(100, 500)
    ]
    documents += [
        (501, generate_text(101, 50).upper()),
        (502, f"{generate_text(502, 50)} {PASSAGE}"),
    ]
    documents += [
        (503, f"{PASSAGE} {generate_text(503, 50)}"),
        (504, f"{generate_text(504, 50)} {BENCHMARK_ITEM}"),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, documents).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    expected_dtypes, removed_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        input_rows, docs = docs.collect(), materialize(
            stage(spark, docs, data_dir), name
        )
        removed_ids.append(
            {row.doc_id for row in input_rows} - {row.doc_id for row in docs.collect()}
        )
    assert removed_ids == [set(range(100, 500, 5)), {2, 3, 501}, set(), {504}, set()]
    assert [(row.text, row.n_chars) for row in input_rows if row.doc_id == 503] == [
        (generate_text(503, 50), len(generate_text(503, 50)))
    ]


def test_empty_corpus_returns_no_pieces(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    assert "sequence_id" in pieces.columns and pieces.isEmpty()


def test_output_sequences_match_tokenized_output_documents(spark, data_dir, tmp_path):
    corpus_dir = shutil.copytree(
        data_dir,
        tmp_path / "corpus",
        ignore=shutil.ignore_patterns("documents.parquet"),
    )
    expected = {1: f"{generate_text(1, 3000)} {PASSAGE}", 2: generate_text(2, 50)}
    documents = [
        (1, expected[1]),
        (2, f"{PASSAGE} {expected[2]}"),
        (3, expected[1]),
        (4, BENCHMARK_ITEM),
    ]
    make_documents_df(spark, documents).write.parquet(f"{corpus_dir}/documents.parquet")
    corpus_pipeline.write_training_data(spark, str(corpus_dir), str(tmp_path))

    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/documents")
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
    ids = defaultdict(list)
    tokenizer = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    for piece in (
        spark.read.parquet(f"{tmp_path}/sequences")
        .select("ids", F.inline("pieces"))
        .sort("start")
        .collect()
    ):
        ids[piece.doc_id] += array("I", piece.ids)[
            piece.offset : piece.offset + piece.length
        ]
    assert ids == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        for n, text in expected.items()
    }


def test_restart_reruns_only_incomplete_stages(spark, tmp_path, monkeypatch):
    corpus_dir, other_corpus_dir, output_dir, work_dir = (
        str(tmp_path / name) for name in ("corpus", "other", "out", "work")
    )
    for input_dir in (corpus_dir, other_corpus_dir):
        make_documents_df(
            spark, [(n, generate_text(n, 5)) for n in range(3)]
        ).write.parquet(f"{input_dir}/documents.parquet")
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            started_stages.append(doc_id)
            predicate = (
                F.raise_error("stopped").cast("boolean")
                if started_stages == [0, 1]
                else F.col("doc_id") != doc_id
            )
            return materialize(docs, "copy").filter(predicate)

        return f"drop_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_drop_stage(0), make_drop_stage(1), corpus_pipeline.STAGES[-1]],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.write_training_data(
            spark, corpus_dir, output_dir, work=work_dir
        )
    with pytest.raises(ValueError, match="another corpus"):
        corpus_pipeline.write_training_data(
            spark, other_corpus_dir, output_dir, work=work_dir
        )
    corpus_pipeline.write_training_data(spark, corpus_dir, output_dir, work=work_dir)
    with pytest.raises(FileExistsError, match="documents and sequences"):
        corpus_pipeline.write_training_data(spark, corpus_dir, output_dir)
    assert started_stages == [0, 1, 1]
    assert [
        row.doc_id for row in spark.read.parquet(f"{output_dir}/documents").collect()
    ] == [2]
