"""Reassemble lines from segments that may end at any byte, even inside a multi-byte character.

A segment is a file in a `trace=NAME` folder, at any depth. The segments of a trace are
concatenated in name order, shorter names first. Any other file is a separate trace.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    explode,
    expr,
    inline,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from wheeltrack.sources.text_files import (
    LINE_ORDER_COLUMNS,
    SPLIT_COLUMNS,
    relative_file_path,
    percent_decode,
)
from wheeltrack.storage import materialize

_SEGMENT_PATH_PATTERN = r"(?s)(?:\A|/)trace=([^/]+)/(.+)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def to_segment_fragments(text_df: DataFrame, folder: str) -> DataFrame:
    """Add trace, segment and split metadata to each `line` of text split on line feeds only."""
    with_metadata = text_df.select(
        relative_file_path(text_df.sparkSession, folder).alias("name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_size").alias("file_size"),
        "line",
    )
    # Project the name and its parts as separate columns so each is evaluated once per line.
    trace, segment = (
        regexp_extract("name", _SEGMENT_PATH_PATTERN, group) for group in (1, 2)
    )
    return with_metadata.withColumns({"escaped": trace, "path": segment}).select(
        coalesce(nullif(percent_decode(col("escaped")), lit("")), "name").alias(
            "trace"
        ),
        octet_length("path").alias("path_length"),
        *("path", "split_start", "file_size", "line"),
    )


def _get_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Return the first and last fragment of each split, with its total `n_bytes` on the first."""
    splits = fragments.groupBy("trace", *SPLIT_COLUMNS).agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum(octet_length("line") + 1).alias("n_bytes"),
    )
    boundaries = splits.withColumn(
        "position", explode(array_distinct(array("first", "last")))
    )
    n_bytes = when(col("position") == col("first"), col("n_bytes")).alias("n_bytes")
    return fragments.join(
        materialize(boundaries.select("position", n_bytes)), "position"
    )


def merge_boundary_lines(fragments: DataFrame, partial_lines: DataFrame) -> DataFrame:
    """Merge fragments across segment boundaries, continuing each trace's entry in `partial_lines`.

    `fragments` is the output of `to_segment_fragments` with a unique, ascending `position`. Each
    resulting `line` has the `LINE_ORDER_COLUMNS` of its last fragment and the `positions` of all
    its fragments. `is_finished` is true once its terminating line feed has arrived.
    """
    fragment = struct(*LINE_ORDER_COLUMNS, "line")
    # The reader strips a byte order mark and does not report whether the last line ended with a
    # line feed, so infer both from the file size.
    unread_bytes = F.max("file_size") - F.sum("n_bytes")
    bom_length = len(_BYTE_ORDER_MARK.encode())
    segments = (
        _get_boundary_fragments(fragments)
        .groupBy("trace", "path")
        .agg(
            F.min(fragment).alias("head"),
            F.max(fragment).alias("tail"),
            unread_bytes.isin(0, bom_length).alias("is_closed"),
            when(unread_bytes > 0, _BYTE_ORDER_MARK).alias("mark"),
        )
    )
    is_multiline = expr("head.position != tail.position")
    ends_with_newline = col("is_closed")
    head = col("head").withField("line", concat_ws("", "mark", "head.line"))
    boundary_fragments = array(
        head.withField("is_finished", is_multiline | ends_with_newline),
        when(
            is_multiline & ~ends_with_newline,
            col("tail").withField("is_finished", lit(False)),
        ),
    )
    carried_over = partial_lines.select(
        "trace", "line", lit(False).alias("is_finished")
    )
    # Carried-over lines have null ordering columns, so they sort first.
    window = Window.partitionBy("trace").orderBy(*LINE_ORDER_COLUMNS)
    line_no = count_if("is_finished").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.select("trace", inline(array_compact(boundary_fragments)))
        .unionByName(carried_over, allowMissingColumns=True)
        .withColumn("line_no", line_no)
        .groupBy("trace", "line_no")
        .agg(
            sort_array(collect_list(fragment)).alias("pieces"),
            bool_or("is_finished").alias("is_finished"),
        )
        .select(
            "trace",
            *[
                element_at("pieces", -1)[name].alias(name)
                for name in LINE_ORDER_COLUMNS
            ],
            array_join("pieces.line", "").alias("line"),
            col("pieces.position").alias("positions"),
            "is_finished",
        )
    )


def get_complete_lines(fragments: DataFrame, boundary_lines: DataFrame) -> DataFrame:
    """Return the interior fragments plus the finished lines from `merge_boundary_lines`."""
    columns = ["trace", *LINE_ORDER_COLUMNS, "line"]
    merged_positions = boundary_lines.select(explode("positions").alias("position"))
    interior_lines = fragments.join(merged_positions, "position", "left_anti")
    return interior_lines.select(columns).union(
        boundary_lines.filter("is_finished").select(columns)
    )
