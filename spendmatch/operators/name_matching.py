"""Fuzzy-match delivered placements by name to plan lines that have no ad-server id.

Similarity is the Jaccard index of two names' word sets, and the result is exact. Names are deduplicated,
and each distinct name uses the cheaper of two strategies:

* Prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) pairs
  only names that share one of their rarest words. If even those are frequent, there are many candidate pairs,
  so each word's names are salted into buckets, frequent words are compared as bitmasks, and a pair is verified
  only at its first shared word.
* Subset enumeration is used when a name has far fewer word subsets than candidates. It generates the subsets
  the name could share with a match, and plan lines are reduced to the best one per subset. This avoids pairwise
  comparison, so the remaining work is linear in the number of names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmatch.functions.dates import month_label, month_start
from spendmatch.functions.text import normalize_text, extract_distinct_words
from spendmatch.operators.billing import filter_trafficked
from spendmatch.operators.rollup import drop_null_keys
from spendmatch.operators.skew import skew_join, spread
from spendmatch.operators.snapshots import get_current_plan
from spendmatch.sources.scratch import materialize

_BLOCKING_KEYS = ["campaign", "month_label"]
_NAME_KEYS = [*_BLOCKING_KEYS, "words"]
_WORD_KEYS = [*_BLOCKING_KEYS, "word"]

# Enumerating one word subset costs about as much as this many bitmask comparisons.
SET_COST = 64
MAX_SET_WORDS = 14
# Approximate number of names from each side in a salt bucket.
NAMES_PER_BUCKET = 1024
# The most frequent words of a campaign month are encoded in these two 64-bit bitmask columns.
_MASK_COLUMNS = ("low_bits", "high_bits")

# Floating-point tolerance that keeps a bound such as 0.3 * 10 from being rounded up to 4.
_EPSILON = 1e-9


def _get_unplanned_names(delivery: DataFrame, current_plan: DataFrame) -> DataFrame:
    delivered_names = (
        drop_null_keys(delivery)
        .select(
            "placement_id",
            month_start("delivery_date").alias("month_start"),
            "campaign",
            "placement",
        )
        .dropna()
        .distinct()
        .withColumn("month_label", month_label("month_start"))
    )
    planned = filter_trafficked(current_plan).select(
        F.col("adserver_placement_id").alias("placement_id"), "month_label"
    )
    unplanned = skew_join(
        delivered_names,
        planned.distinct(),
        ["placement_id", "month_label"],
        "left_anti",
    )
    return unplanned.select(
        "placement_id",
        normalize_text("campaign").alias("campaign"),
        "month_label",
        extract_distinct_words("placement").alias("words"),
    )


def _get_unmatched_plan_lines(current_plan: DataFrame) -> DataFrame:
    lines = current_plan.filter(F.col("adserver_placement_id").isNull()).select(
        "placement_number",
        normalize_text("campaign").alias("campaign"),
        "month_label",
        extract_distinct_words("placement").alias("words"),
    )
    return lines.dropna()


def _is_plan_line() -> Column:
    return F.col("placement_number").isNotNull()


def _encode_distinct_names(name_rows: DataFrame, set_cost: int) -> DataFrame:
    """Deduplicate each side's names and add ``shareable``: their words that occur on both sides, rarest first.

    ``bits`` holds the bit index of each of these words, or null for a ``rare`` word.
    """
    names = name_rows.groupBy(*_NAME_KEYS, _is_plan_line()).agg(
        F.min("placement_number").alias("placement_number")
    )
    names = names.select(*_NAME_KEYS, "placement_number")
    line_count = F.count_if(_is_plan_line())
    placement_count = F.count_if(~_is_plan_line())
    name_words = names.withColumn("word", F.explode("words"))
    pair_counts = name_words.groupBy(*_WORD_KEYS).agg(
        (line_count.cast("double") * placement_count).alias("pairings")
    )
    pair_counts = materialize(
        pair_counts.filter(F.col("pairings") > 0), "word-pairings"
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy(*_BLOCKING_KEYS).orderBy(F.desc("pairings"), F.desc("word"))
    )
    frequent_words = pair_counts.select(
        *_WORD_KEYS, frequency_rank.alias("rank")
    ).filter(F.col("rank") <= 64 * len(_MASK_COLUMNS))
    vocabulary = pair_counts.join(frequent_words, _WORD_KEYS, "left").withColumn(
        "bit", F.col("rank") - 1
    )
    sorted_words = (
        skew_join(name_words, vocabulary, _WORD_KEYS)
        .groupBy(*names.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("pairings", "word", "bit"))).alias(
                "ordered"
            )
        )
    )
    block_sizes = names.groupBy(*_BLOCKING_KEYS).agg(
        F.least(line_count, placement_count).alias("crowd")
    )
    word_count = F.size("ordered")
    return skew_join(sorted_words, block_sizes, _BLOCKING_KEYS).select(
        *names.columns,
        F.col("ordered.word").alias("shareable"),
        F.col("ordered.bit").alias("bits"),
        F.filter("ordered", lambda word: word["bit"].isNull())["word"].alias("rare"),
        (
            (word_count <= MAX_SET_WORDS)
            & (F.pow(F.lit(2), word_count) * set_cost < F.col("crowd"))
        ).alias("by_sets"),
    )


def _min_overlap(threshold: float) -> Column:
    """Return the minimum number of words a name must share with any match."""
    return F.ceil(F.size("words") * threshold - _EPSILON).cast("int")


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (F.col("size") + F.col("line_size") - overlap)


def _build_bitmask(bit_indices: Column, segment: int) -> Column:
    """Pack the bit indices from ``64 * segment`` to ``64 * segment + 63`` into a 64-bit mask."""
    one = F.lit(1).cast("long")
    segment_bits = F.filter(bit_indices, lambda bit: F.shiftright(bit, 6) == segment)
    return F.aggregate(
        segment_bits,
        one - 1,
        lambda mask, bit: mask.bitwiseOR(F.call_function("shiftleft", one, bit % 64)),
    )


def _build_prefix_index(names: DataFrame, threshold: float) -> DataFrame:
    """Explode each name into one row per prefix word, meaning any word that could be the first shared with a match.

    Each row includes bitmasks of the preceding words and counts of the remaining words.
    """
    shareable_count = F.size("shareable")
    position = F.col("position")
    prefix = F.slice(
        "shareable",
        1,
        F.greatest(shareable_count - _min_overlap(threshold) + 1, F.lit(0)),
    )
    masks = {
        name: _build_bitmask(F.col("bits"), segment)
        for segment, name in enumerate(_MASK_COLUMNS)
    }
    masks |= {
        f"{name}_before": _build_bitmask(F.slice("bits", 1, position), segment)
        for segment, name in enumerate(_MASK_COLUMNS)
    }
    sizes = {
        "size": F.size("words"),
        "words_left": shareable_count - position,
        "rare_left": F.greatest(F.size("rare") - position, F.lit(0)),
    }
    entries = names.select("*", F.posexplode(prefix).alias("position", "word"))
    return entries.withColumns(masks | sizes).drop("shareable", "bits")


def _salt_prefix_entries(
    entries: DataFrame, threshold: float, tile_names: int
) -> DataFrame:
    """Salt each word's entries into buckets per side, and replicate each entry to every bucket of the other side.

    An entry is pruned if it has too few remaining words to reach the threshold even with its shortest candidate.
    """
    sides = {"placement": ~_is_plan_line(), "line": _is_plan_line()}
    word_stats = entries.groupBy(*_WORD_KEYS).agg(
        *(
            F.ceil(F.count_if(is_side) / tile_names).alias(f"{side}_tiles")
            for side, is_side in sides.items()
        ),
        *(
            F.min(F.when(is_side, F.col("size"))).alias(f"shortest_{side}")
            for side, is_side in sides.items()
        ),
    )
    min_candidate_size = F.when(_is_plan_line(), F.col("shortest_placement")).otherwise(
        F.col("shortest_line")
    )
    can_match = F.col("words_left") * (1 + threshold) + _EPSILON >= threshold * (
        F.col("size") + min_candidate_size
    )
    salted = skew_join(entries, word_stats, _WORD_KEYS).filter(can_match)
    for side, is_side in sides.items():
        bucket_count = F.col(f"{side}_tiles")
        own_bucket = F.array(F.pmod(F.hash("words"), bucket_count))
        all_buckets = F.sequence(F.lit(0), bucket_count - 1)
        salted = salted.withColumn(
            f"{side}_tile",
            F.explode(F.when(is_side, own_bucket).otherwise(all_buckets)),
        )
    return salted.select(*entries.columns, "placement_tile", "line_tile")


def _match_by_prefix(names: DataFrame, threshold: float, tile_names: int) -> DataFrame:
    """Return one row per candidate pair from prefix filtering, except where both names use subset enumeration."""
    salted = _salt_prefix_entries(
        materialize(_build_prefix_index(names, threshold), "prefix-entries"),
        threshold,
        tile_names,
    )
    bucket_keys = [*_WORD_KEYS, "placement_tile", "line_tile"]
    feature_columns = ["by_sets", "size", "rare", "rare_left", *_MASK_COLUMNS]
    lines = salted.filter(_is_plan_line()).select(
        *bucket_keys,
        "placement_number",
        *(F.col(name).alias(f"line_{name}") for name in feature_columns),
    )
    line_strategies = F.array_distinct(F.array(F.lit(False), ~F.col("by_sets")))
    placements = (
        salted.filter(~_is_plan_line())
        .drop("placement_number")
        .withColumn("line_by_sets", F.explode(line_strategies))
    )

    def count_shared_bits(suffix: str = "") -> Column:
        return sum(
            F.bit_count(F.col(name + suffix).bitwiseAND(F.col(f"line_{name}")))
            for name in _MASK_COLUMNS
        )

    can_match = (
        _jaccard_similarity(
            count_shared_bits() + F.least("rare_left", "line_rare_left")
        )
        >= threshold
    )
    no_prior_rare_overlap = ~F.arrays_overlap(
        F.slice("rare", 1, F.col("position")), "line_rare"
    )
    overlap = count_shared_bits() + F.size(F.array_intersect("rare", "line_rare"))
    join_keys = [*bucket_keys, "line_by_sets"]
    return (
        spread(placements, *join_keys)
        .join(spread(lines, *join_keys).hint("merge"), join_keys)
        .filter(
            F.when(
                (count_shared_bits("_before") == 0) & can_match, no_prior_rare_overlap
            )
        )
        .select(
            *_NAME_KEYS,
            "placement_number",
            _jaccard_similarity(overlap).alias("similarity"),
        )
    )


def _match_by_word_sets(names: DataFrame, threshold: float) -> DataFrame:
    """Return candidate matches among the names that use subset enumeration.

    Of the plan lines that contain a given subset, the shortest is the most similar. A proper subset of two
    names' intersection underestimates their similarity, but the full intersection is also enumerated.
    """
    subset_masks = F.sequence(
        F.lit(1), F.pow(F.lit(2), F.size("shareable")).cast("int") - 1
    )
    subset_words = F.filter(
        "shareable", lambda _, index: F.getbit("choice", index) == 1
    )
    subsets = (
        names.filter("by_sets")
        .withColumn("choice", F.explode(subset_masks))
        .filter(F.bit_count("choice") >= _min_overlap(threshold))
        .withColumn("word_set", F.array_join(subset_words, " "))
    )
    shortest_line = F.min(
        F.struct(F.size("words").alias("line_size"), "placement_number")
    )
    lines = (
        subsets.filter(_is_plan_line())
        .groupBy(*_BLOCKING_KEYS, "word_set")
        .agg(shortest_line.alias("line"))
    )
    placements = subsets.filter(~_is_plan_line()).select(
        *_NAME_KEYS, "word_set", F.bit_count("choice").alias("shared")
    )
    matched = skew_join(
        placements,
        lines.select(*_BLOCKING_KEYS, "word_set", "line.*"),
        [*_BLOCKING_KEYS, "word_set"],
    )
    matched = matched.withColumn("size", F.size("words"))
    return matched.select(
        *_NAME_KEYS,
        "placement_number",
        _jaccard_similarity(F.col("shared")).alias("similarity"),
    )


def find_candidate_matches(
    name_rows: DataFrame,
    threshold: float,
    set_cost: int = SET_COST,
    tile_names: int = NAMES_PER_BUCKET,
) -> DataFrame:
    """Return each name's candidate plan lines with their ``similarity``. The candidates include its best match.

    ``name_rows`` has ``campaign, month_label, words`` and a ``placement_number``, which is null except on plan lines.
    """
    names = spread(
        materialize(_encode_distinct_names(name_rows, set_cost), "distinct-names"),
        *_NAME_KEYS,
    )
    return _match_by_prefix(names, threshold, tile_names).unionByName(
        _match_by_word_sets(names, threshold)
    )


def suggest_matches(
    delivery: DataFrame,
    plan: DataFrame,
    threshold: float = 0.5,
    set_cost: int = SET_COST,
    tile_names: int = NAMES_PER_BUCKET,
) -> DataFrame:
    """Match each unplanned placement month to the untrafficked plan line in its campaign with the most similar name.

    ``set_cost`` controls the choice of strategy and ``tile_names`` sets the bucket size; neither affects the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    current_plan = get_current_plan(plan)
    name_rows = _get_unplanned_names(delivery, current_plan).unionByName(
        _get_unmatched_plan_lines(current_plan), allowMissingColumns=True
    )
    name_rows = materialize(name_rows, "placement-names")
    best_matches = (
        find_candidate_matches(name_rows, threshold, set_cost, tile_names)
        .filter(F.col("similarity") >= threshold)
        .groupBy(*_NAME_KEYS)
        .agg(
            F.min(
                F.struct((-F.col("similarity")).alias("distance"), "placement_number")
            ).alias("best")
        )
    )
    return (
        skew_join(name_rows.filter(~_is_plan_line()), best_matches, _NAME_KEYS)
        .groupBy("placement_id", "month_label")
        .agg(F.min("best").alias("best"))
        .select(
            "placement_id",
            "month_label",
            "best.placement_number",
            (-F.col("best.distance")).alias("similarity"),
        )
    )
