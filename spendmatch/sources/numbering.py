"""Add 1-based line or CSV record numbers and per-file counts to text files.

The input is either whole files (``file_name, content``) or lines from independently read blocks
(``file_name, file_bytes, block, text``). Both produce the same rows. Lines end with LF or CRLF, a trailing
line ending does not start a new line, and the byte-order mark (BOM) is stripped.

Arrays are exploded with ``posexplode_outer``. With ``posexplode``, Spark adds a non-empty filter that
evaluates the split two more times per file.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendmatch.functions.csv_text import ends_inside_quotes, split_records
from spendmatch.sources.scratch import materialize

_BLOCK_KEYS = ["file_name", "block"]
_BYTE_ORDER_MARK = "\ufeff"


def _content_without_bom() -> Column:
    content = F.col("content")
    return F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)


def _strip_line_ending(text: Column, is_terminated: Column) -> Column:
    """Strip the CR of a CRLF line ending. A CR that is not followed by LF is preserved."""
    return F.when(
        is_terminated & text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole files into rows of ``file_name, line_no, line_count, line``."""
    split_df = files.withColumn(
        "pieces",
        F.split(F.replace(_content_without_bom(), F.lit("\r\n"), F.lit("\n")), "\n"),
    )
    line_count = F.size("pieces").cast("long") - (
        F.element_at("pieces", -1) == ""
    ).cast("long")
    return (
        split_df.withColumn("line_count", line_count)
        .select(
            "file_name",
            "line_count",
            F.posexplode_outer("pieces").alias("position", "line"),
        )
        .filter(F.col("position") < F.col("line_count"))
        .select(
            "file_name",
            (F.col("position").cast("long") + 1).alias("line_no"),
            "line_count",
            "line",
        )
    )


def records_of_files(
    files: DataFrame, skip_lines: int = 0, cut_unclosed: bool = False
) -> DataFrame:
    """Split whole files into rows of ``file_name, record_no, record_count, record``, preserving quoted line breaks."""
    body = _content_without_bom()
    if skip_lines:
        body = F.get(F.split(body, "\n", skip_lines + 1), skip_lines)
    record = F.regexp_replace("record", r"\r?\n\z", "")
    if cut_unclosed:
        is_unclosed = (
            F.col("position") == F.col("record_count") - 1
        ) & ends_inside_quotes(F.col("record"))
        record = F.when(is_unclosed, F.split("record", r"\r?\n", 2)[0]).otherwise(
            record
        )
    return (
        files.select("file_name", split_records(body).alias("records"))
        .withColumn("record_count", F.size("records").cast("long"))
        .select(
            "file_name",
            "record_count",
            F.posexplode_outer("records").alias("position", "record"),
        )
        .filter(F.col("position").isNotNull())
        .select(
            "file_name",
            (F.col("position").cast("long") + 1).alias("record_no"),
            "record_count",
            record.alias("record"),
        )
    )


def _number_block_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, ``line_count`` and ``is_ended`` (whether the line is LF-terminated).

    The per-file window processes only one row per block. The lines are materialized first because a second
    scan may split the files at different offsets.
    """
    lines = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id()), "block-lines"
    )
    block_stats = lines.groupBy(*_BLOCK_KEYS, "file_bytes").agg(
        F.max("serial").alias("last_serial"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("text") + 1).alias("ended_bytes"),
    )
    file_window = Window.partitionBy("file_name")
    # The reader strips line endings and the BOM, so a trailing LF can only be detected from the file size.
    unread_bytes = F.col("file_bytes") - F.sum("ended_bytes").over(file_window)
    block_offsets = block_stats.select(
        *_BLOCK_KEYS,
        (
            F.sum("lines").over(file_window.orderBy("block")) - F.col("last_serial")
        ).alias("shift"),
        F.sum("lines").over(file_window).alias("line_count"),
        unread_bytes.isin(0, len(_BYTE_ORDER_MARK.encode())).alias("all_ended"),
    )
    line_no = F.col("serial") + F.col("shift")
    is_terminated = F.col("all_ended") | (line_no < F.col("line_count"))
    return lines.join(materialize(block_offsets, "block-shifts"), _BLOCK_KEYS).select(
        *_BLOCK_KEYS,
        line_no.alias("line_no"),
        "line_count",
        is_terminated.alias("is_ended"),
        "text",
    )


def lines_of_blocks(lines: DataFrame) -> DataFrame:
    """Like ``lines_of_files``, for files read in blocks. The lines must still be in scan order."""
    return _number_block_lines(lines).select(
        "file_name",
        "line_no",
        "line_count",
        _strip_line_ending(F.col("text"), F.col("is_ended")).alias("line"),
    )


def _accumulate_quote_states(
    segments: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Replace each segment's quote state transition with the cumulative transition through that segment.

    ``open_if_closed`` and ``open_if_open`` indicate whether a quoted field is open after a text segment,
    given the state before it. Each segment therefore preserves, toggles or unconditionally sets the state.
    The cumulative state is the last one set, with all subsequent toggles applied.
    """
    if_closed = F.col("open_if_closed")
    if_open = F.col("open_if_open")
    flipped = F.col("flipped")
    last_set_state = F.last(
        F.when(if_closed == if_open, if_open != flipped), ignorenulls=True
    ).over(ordered_window)
    return (
        segments.withColumn(
            "flipped", F.count_if(if_closed & ~if_open).over(ordered_window) % 2 == 1
        )
        .withColumns(
            {
                "open_if_closed": F.coalesce(last_set_state, F.lit(False)) != flipped,
                "open_if_open": F.coalesce(last_set_state, F.lit(True)) != flipped,
            }
        )
        .drop("flipped")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("starts_open"), F.col(f"{prefix}_if_open")).otherwise(
        F.col(f"{prefix}_if_closed")
    )


def _compute_block_start_states(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state and record offset, and its file's record count and final quote state."""
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy("block")
    block_stats = lines.groupBy(*_BLOCK_KEYS).agg(
        F.max_by("open_if_closed", "line_no").alias("open_if_closed"),
        F.max_by("open_if_open", "line_no").alias("open_if_open"),
        F.count_if("ends_if_closed").alias("ended_if_closed"),
        F.count_if("ends_if_open").alias("ended_if_open"),
    )
    completed_count = _select_by_quote_state("ended")
    return (
        _accumulate_quote_states(block_stats, ordered_window)
        .withColumn(
            "starts_open", F.lag("open_if_closed", default=False).over(ordered_window)
        )
        .select(
            *_BLOCK_KEYS,
            "starts_open",
            (F.sum(completed_count).over(ordered_window) - completed_count).alias(
                "ended_before_block"
            ),
            F.sum(completed_count).over(file_window).alias("record_count"),
            F.max_by("open_if_closed", "block")
            .over(file_window)
            .alias("file_ends_open"),
        )
    )


def records_of_blocks(
    lines: DataFrame, skip_lines: int = 0, cut_unclosed: bool = False
) -> DataFrame:
    """Like ``records_of_files``, for files read in blocks.

    Whether a block starts inside a quoted field depends on earlier blocks. Each block is evaluated for both
    initial states, and a pass over one summary row per block then resolves the actual state.
    """
    text = F.col("text")
    is_last_line = F.col("line_no") == F.col("line_count")
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    line_transitions = (
        _number_block_lines(lines)
        .filter(F.col("line_no") > skip_lines)
        .withColumn("open_if_closed", ends_inside_quotes(text))
        .withColumn(
            "open_if_open",
            ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text)),
        )
    )
    line_states = _accumulate_quote_states(line_transitions, block_window)
    for suffix in ("if_closed", "if_open"):
        line_states = line_states.withColumn(
            f"ends_{suffix}", ~F.col(f"open_{suffix}") | is_last_line
        )
        line_states = line_states.withColumn(
            f"ended_{suffix}", F.count_if(f"ends_{suffix}").over(preceding_window)
        )
        was_open = F.lag(f"open_{suffix}", default=suffix == "if_open").over(
            block_window
        )
        line_states = line_states.withColumn(f"continues_{suffix}", was_open)

    numbered = line_states.join(_compute_block_start_states(line_states), _BLOCK_KEYS)
    numbered = numbered.withColumn(
        "record_no", F.col("ended_before_block") + _select_by_quote_state("ended") + 1
    )
    if cut_unclosed:
        is_unclosed = F.col("file_ends_open") & (
            F.col("record_no") == F.col("record_count")
        )
        numbered = numbered.filter(~(is_unclosed & _select_by_quote_state("continues")))
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    return (
        numbered.groupBy("file_name", "record_no", "record_count")
        .agg(joined_lines.alias("record"), F.bool_and("is_ended").alias("is_ended"))
        .withColumn("record", _strip_line_ending(F.col("record"), F.col("is_ended")))
        .drop("is_ended")
    )
