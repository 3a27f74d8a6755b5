"""Parallel assembly of CSV lines into records, with support for multiline quoted fields.

Whether a line starts inside quotes depends on all preceding lines. However, a line or a block of
lines can be evaluated independently for both start states, so only one summary per block has to be
processed in order. The resolved state is joined back as one bit per line, which is small enough to
broadcast, so only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardtally.functions.csv_cells import has_unclosed_quote
from wardtally.operators.joins import Lookup
from wardtally.workspace import materialize, stage

BLOCK_LINES = 4096


def summarise_csv_blocks(
    lines: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Summarise blocks once for :func:`assemble_csv_records` and :func:`extract_csv_headers`."""
    return materialize(_blocks(lines, file_keys))


def assemble_csv_records(
    lines: DataFrame,
    file_keys: Sequence[str] = ("file_name",),
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Assemble each file's numbered lines into records, dropping empty lines between records.

    Each row has the raw ``record``, its ``first_line`` and ``last_line``, and an ``unclosed`` flag
    that is set if the file ends inside its quotes. Pass ``blocks`` to reuse the output of
    :func:`summarise_csv_blocks` for these lines.
    """
    single_line_exprs = (
        "line_no AS first_line",
        "line_no AS last_line",
        "line AS record",
    )

    def to_single_line_records(df: DataFrame) -> DataFrame:
        return df.where("line != ''").selectExpr(
            *file_keys, *single_line_exprs, "false AS unclosed"
        )

    if blocks is None:
        blocks = summarise_csv_blocks(lines, file_keys)
    if blocks.where("exists(turns, turn -> turn.opens)").isEmpty():
        return to_single_line_records(lines)

    annotated = _with_first_lines(lines, blocks, file_keys)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_records = (
        annotated.where("first_line IS NOT NULL")
        .groupBy(*file_keys, "first_line")
        .agg(
            F.max("line_no"),
            F.array_join(sorted_lines.line, "\n"),
            F.max_by("goes_on", "line_no"),
        )
    )
    return to_single_line_records(annotated.where("first_line IS NULL")).union(
        multiline_records
    )


def extract_csv_headers(
    records: DataFrame, blocks: DataFrame, file_keys: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the ``record`` that starts on each file's first line, unless that line is empty.

    Block summaries include first lines, so ``records`` is scanned only if a header is multiline.
    """
    headers = blocks.selectExpr(*file_keys, "line_one AS record").where("record != ''")
    if headers.where(has_unclosed_quote(F.col("record"))).isEmpty():
        return headers
    return records.where("first_line = 1").select(*file_keys, "record")


def _assign_blocks(lines: DataFrame) -> DataFrame:
    """Add ``block`` (the block's starting line number) and ``place`` (the line's offset in it)."""
    offset = F.pmod("line_no", F.lit(BLOCK_LINES))
    return lines.withColumns(
        {"block": F.col("line_no") - offset, "place": offset.cast("int")}
    )


def _blocks(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Collect each block's quote transitions (``turns``): lines that can open or close quotes.

    A file's first block also carries the text of the first line in ``line_one``.
    """
    line = F.col("line")
    opens = has_unclosed_quote(line)
    closes = ~has_unclosed_quote(F.concat(F.lit('"'), line))
    transition = F.struct("line_no", opens.alias("opens"), closes.alias("closes"))
    annotated = _assign_blocks(lines).withColumn(
        "turn", F.when(line.contains('"'), transition)
    )
    return annotated.groupBy(*file_keys, "block").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.max(F.when(F.col("line_no") == 1, line)).alias("line_one"),
    )


def _scan_quote_transitions(open_since: str) -> Column:
    """Fold over a block's quote transitions.

    ``open_since`` is the first line of the record open at the start of the block, or null. The
    result has the equivalent for the block's end as ``since``, and the ``spans`` closed within it.
    """
    return F.expr(f"""aggregate(
            turns,
            struct(bigint({open_since}) AS since,
                   CAST(array() AS array<struct<since: bigint, until: bigint>>) AS spans),
            (state, turn) -> CASE
                WHEN state.since IS NULL AND turn.opens
                THEN struct(turn.line_no AS since, state.spans AS spans)
                WHEN state.since IS NOT NULL AND turn.closes
                THEN struct(bigint(NULL) AS since, array_append(
                    state.spans, struct(state.since AS since, turn.line_no AS until)) AS spans)
                ELSE state END)""")


def _resolve_block_start_states(
    blocks: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Find the first line of the record, if any, that is still open at the start of each block.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. The state
    therefore follows from the last reset and the parity of the toggles since then. The window holds
    only one small row per block.
    """
    file_window = Window.partitionBy(*file_keys).orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    states = blocks.select(
        *file_keys,
        "block",
        _scan_quote_transitions("NULL").since.alias("if_closed"),
        _scan_quote_transitions("block - 1").since.alias("if_open"),
    )
    opens = F.col("if_closed").isNotNull()
    stays_open = F.col("if_open").isNotNull()
    states = states.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(file_window) % 2 == 1
    )
    last_reset = F.last(
        F.when(opens == stays_open, opens != F.col("flipped")), ignorenulls=True
    )
    states = states.withColumn(
        "ends_open", last_reset.over(file_window).eqNullSafe(True) != F.col("flipped")
    )
    states = states.withColumn(
        "starts_open", F.lag("ends_open", default=False).over(file_window)
    )

    new_record_start = F.expr("if(starts_open, nullif(if_open, block - 1), if_closed)")
    open_since = F.when(
        F.col("starts_open"), F.max(new_record_start).over(preceding_window)
    )
    return states.select(*file_keys, "block", open_since.alias("open_since"))


def _build_continuation_bitmaps(
    blocks: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Build a ``bitmap`` of the line offsets that start inside quotes, for blocks that have any.

    It includes the offset just past the block, to show whether the last line's record continues.
    """
    block_states = blocks.join(
        _resolve_block_start_states(blocks, file_keys), [*file_keys, "block"]
    )
    open_span = f"struct(walk.since AS since, block + {BLOCK_LINES} AS until)"
    return (
        block_states.withColumn("walk", _scan_quote_transitions("open_since"))
        .selectExpr(
            *file_keys,
            "block",
            "open_since",
            f"inline(array_append(walk.spans, {open_span}))",
        )
        .where("since < until")
        .withColumn(
            "place", F.expr("explode(sequence(greatest(since + 1, block), until))")
        )
        .withColumn("place", F.expr("place - block"))
        .groupBy(*file_keys, "block", "open_since")
        .agg(
            F.expr(
                "substr(bitmap_construct_agg(place), 1, max(place) div 8 + 1) AS bitmap"
            )
        )
    )


def _with_first_lines(
    lines: DataFrame, blocks: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Tag lines of multiline records with ``first_line`` and the ``goes_on`` continuation flag.

    The record starts at the nearest unset bit at or before the line: in the line's own byte, else
    in the last preceding byte that has an unset bit, else in an earlier block.
    """
    prefix_hex = "trim(TRAILING 'F' FROM hex(substr(bitmap, 1, place div 8)))"
    prefix_end = f"int(nullif((length({prefix_hex}) + 1) div 2, 0) * 8 - 1)"
    first_line = F.coalesce(
        _last_unset_line("place"), _last_unset_line(prefix_end), "open_since"
    )
    continues = _is_bit_set("place + 1")

    bitmaps = Lookup(
        _build_continuation_bitmaps(blocks, file_keys), [*file_keys, "block"]
    )
    annotated = bitmaps.join_to(_assign_blocks(lines), may_be_skewed=False).select(
        *file_keys,
        "line_no",
        "line",
        F.when(_is_bit_set("place") | continues, first_line).alias("first_line"),
        continues.alias("goes_on"),
    )
    # A non-broadcast join shuffles all lines, so stage it to avoid repeating that per consumer.
    return annotated if bitmaps.is_small else stage(annotated)


def _bitmap_byte(place: str) -> str:
    """Build SQL for the value of the ``bitmap`` byte holding bit ``place``; null past the end."""
    return f"int(conv(hex(substr(bitmap, ({place}) div 8 + 1, 1)), 16, 10))"


def _is_bit_set(place: str) -> Column:
    return F.expr(f"bit_get({_bitmap_byte(place)}, ({place}) % 8) <=> 1")


def _last_unset_line(place: str) -> Column:
    """Return the last line with an unset bit at or before ``place`` in the same byte, or null."""
    unset_bits = f"~{_bitmap_byte(place)} & (shiftleft(2, ({place}) % 8) - 1)"
    return F.expr(
        f"block + ({place}) div 8 * 8 + length(bin(nullif({unset_bits}, 0))) - 1"
    )
