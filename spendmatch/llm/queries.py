"""Queries that apply each corpus operator to a full table in a data directory. Each takes ``(spark, data_dir)``.

Where an operator returns texts or token ids, the query reports their digests, so that runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendmatch.llm import sharding
from spendmatch.llm.decontamination import find_contamination
from spendmatch.llm.documents import DOC_KEY, in_fold, text_bytes
from spendmatch.llm.language_model import compute_ppm_scores, compute_unigram_scores
from spendmatch.llm.packing import ID_BYTES, balance_steps, pack_documents
from spendmatch.llm.simhash import find_near_duplicate_groups
from spendmatch.llm.spans import total_span_length
from spendmatch.llm.substring_dedup import find_duplicate_word_spans
from spendmatch.llm.suffix_dedup import remove_repeated_bytes
from spendmatch.llm.tokenizer import read_tokenizer
from spendmatch.llm.top_k import quantize, top_k
from spendmatch.llm.toxicity import (
    ToxicityModel,
    compute_toxicity_scores,
    train_on_labels,
)
from spendmatch.llm.url_filter import classify_urls
from spendmatch.operators.skew import skew_join
from spendmatch.sources.scratch import materialize, create_scratch_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 24
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and pack them into sequences of up to 2048 tokens."""
    return pack_documents(
        docs, read_tokenizer(TOKENIZER), end_id=END_ID, tiers=(512, 1024, 2048)
    )


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of up to 2048 tokens, balance the steps, and report each piece's placement."""

    def with_checksum(piece: Column) -> Column:
        byte_offset, byte_length = (
            piece[field].cast("int") * ID_BYTES for field in ("offset", "length")
        )
        return piece.withField(
            "ids_crc32", F.crc32(F.substring("ids", byte_offset + 1, byte_length))
        )

    sequences = build_training_sequences(docs).withColumn(
        "pieces", F.transform("pieces", with_checksum)
    )
    sequences = balance_steps(sequences.drop("ids"))
    return sequences.select("*", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step",
        "worker",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document's tokens are placed in the training sequences."""
    return build_packing_report(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all occurrences of repeated 400-byte substrings."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after deduplicating 20-word spans, keeping the first occurrence."""
    single_spaced = F.trim(F.regexp_replace("kept", r"\s{2,}|[\t-\r]", " "))
    return find_duplicate_word_spans(
        read_corpus_table(spark, data_dir), min_words=20
    ).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_removed"),
        F.sha2(single_spaced, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a word unigram baseline, holding out 10% from both."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(10, 0)
    baseline = materialize(compute_unigram_scores(docs, ~held_out), "baseline-scores")
    scores = compute_ppm_scores(docs, ~held_out).drop("doc_id").dropDuplicates(DOC_KEY)
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    ]
    return skew_join(baseline, scores, DOC_KEY).select(
        "doc_id", held_out.alias("held_out"), *metric_cols
    )


def train_toxicity_with_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out both the texts and the labels of 25% of the ids."""
    return train_on_labels(docs.filter(~in_fold(4, 2)), labels.filter(~in_fold(4, 2)))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_corpus_table(spark, data_dir)
    scores = compute_toxicity_scores(
        docs,
        train_toxicity_with_holdout(docs, read_corpus_table(spark, data_dir, "labels")),
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", predicted.alias("predicted")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with an exact or fuzzy match of a benchmark item, and report the item and match position."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every hundredth embedding, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to byte-balanced shards via a persisted slot map. ``slot`` is the position within the shard."""
    checksum = F.crc32(text_bytes()).alias("text_crc32")
    records = materialize(
        sharding.to_document_records(
            read_corpus_table(spark, data_dir), "doc_id", checksum
        ),
        "records",
    )
    slot_map_dir = create_scratch_dir(spark, "slot-maps")
    sharding.plan_shards(records, NUM_SHARDS).save(spark, slot_map_dir)
    slot_map = sharding.SlotMap.load(spark, slot_map_dir)
    return sharding.add_shard_positions(
        sharding.assign_shards(records, slot_map)
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )
