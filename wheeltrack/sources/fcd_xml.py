"""Read floating car data (FCD) traces with an XML parser.

A sample's time is stored only on the enclosing `<timestep>`, and Spark's XML source cannot split a
file. Files are therefore split as text at every `<timestep ` and each block is parsed with
`from_xml`: one large file is read by many tasks, no shuffle is needed, and a malformed block
affects only its own rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    from_xml,
    lit,
    octet_length,
    posexplode_outer,
    raise_error,
    regexp_replace,
    replace,
    row_number,
    size,
    when,
)

from wheeltrack.functions.columns import once
from wheeltrack.functions.numbers import parse_decimal
from wheeltrack.schemas import (
    MEASURES,
    ROAD_COLUMN_BY_KIND,
    is_numeric_field,
    sample_columns,
)
from wheeltrack.sources.text_files import LINE_ORDER_COLUMNS, read_lines
from wheeltrack.storage import materialize

BLOCK_START = "<timestep "

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "#malformed",
    "attributePrefix": "@",
    "ignoreSurroundingSpaces": "false",
}

_ASSIGNMENT = r"""\s*=\s*(?:"[^"]*"|'[^']*')"""
_CAPITALISED_ELEMENT = r"(</?)(?=[a-z]*+[A-Z])"
_CAPITALISED_ATTRIBUTE = rf"((?:<[a-z]++|\G)(?:\s++[^\sA-Z=<>]++{_ASSIGNMENT})*+\s++)([^\s=<>]++)({_ASSIGNMENT})"

LARGE_BLOCK_BYTES = 200_000
_RUN = "wheeltrack-run"
_SELF_CLOSING_RUN = (
    r"""(?:\s*+<\w(?:[^<>"']++|"[^<>"]*+"|'[^<>']*+')*+(?<=/)>){1,256}+"""
)


def _mask_uppercase_names(block: Column) -> Column:
    """Rename elements and attributes that contain uppercase letters.

    `from_xml` would otherwise match them to the lowercase fields of the schema.
    """
    renamed = regexp_replace(
        regexp_replace(block, _CAPITALISED_ELEMENT, "$1other-"),
        _CAPITALISED_ATTRIBUTE,
        "$1$2-other$3",
    )
    return when(block.rlike("[A-Z]"), renamed).otherwise(block)


def _chunk_self_closing_tags(body: Column) -> Column:
    """Group consecutive self-closing tags in a large block under wrapper elements.

    `from_xml` copies an array for every element it appends, so one long array takes quadratic
    time. The wrappers do not affect whether a block is well-formed, and `_collect_child_elements`
    flattens them again.
    """
    for tag_prefix in ("<", "</"):
        body = replace(
            body, lit(f"{tag_prefix}{_RUN}"), lit(f"{tag_prefix}other-{_RUN}")
        )
    wrapped = regexp_replace(body, _SELF_CLOSING_RUN, f"<{_RUN}>$0</{_RUN}>")
    return when(octet_length(body) > LARGE_BLOCK_BYTES, wrapped).otherwise(body)


def _collect_child_elements(parsed: Column, element: str) -> Column:
    arrays = array_prepend(coalesce(parsed[_RUN][element], array()), parsed[element])
    return flatten(array_compact(arrays))


def _read_raw_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Return the text after each `BLOCK_START` as `line`. Triggers one job that only scans text.

    A block truncated at its start looks like the prolog before a file's first block. Only these
    few prolog-like records are ranked to tell them apart, which avoids shuffling the rest.
    """
    records = read_lines(spark, path, separator=BLOCK_START)
    text = col("line")
    is_prolog_like = text.rlike(r"\A\s*(?:<|\z)") & ~text.rlike(
        "<vehicle|<person|</timestep"
    )
    rank = row_number().over(Window.partitionBy("path").orderBy(*LINE_ORDER_COLUMNS))
    truncated = (
        records.filter(is_prolog_like)
        .withColumn("rank", rank)
        .filter("rank > 1")
        .drop("rank")
    )
    return records.filter(~is_prolog_like).unionByName(materialize(truncated))


def _read_blocks(
    spark: SparkSession, path: str, attributes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse each block into its `trace`, time, `problem`, text and an array per requested element."""
    elements_ddl = ", ".join(
        f"{element} array<struct<{', '.join(f'`@{name}` string' for name in names)}>>"
        for element, names in attributes.items()
    )
    schema = f"`@time` string, {elements_ddl}, `{_RUN}` array<struct<{elements_ddl}>>, `#malformed` string"
    text = col("line")
    block = concat(lit(BLOCK_START), text)
    prepared = _mask_uppercase_names(
        concat(lit(BLOCK_START), _chunk_self_closing_tags(text))
    )
    parsed = col("parsed")
    return (
        _read_raw_blocks(spark, path)
        .withColumn("parsed", once(from_xml(prepared, schema, XML_OPTIONS)))
        .withColumn("time_s", parse_decimal(parsed["@time"]))
        .select(
            "trace",
            "time_s",
            parsed["@time"].alias("time_text"),
            when(parsed["#malformed"].isNotNull(), "malformed XML")
            .when(col("time_s").isNull(), "bad time")
            .alias("problem"),
            block.alias("block"),
            *[
                _collect_child_elements(parsed, element).alias(element)
                for element in attributes
            ],
        )
    )


def _problem_columns() -> list[Column]:
    return [
        col("problem"),
        when(col("problem").isNotNull(), col("block")).alias("block"),
    ]


def scan_samples(
    spark: SparkSession, path: str, kind: str, raw: bool = False
) -> DataFrame:
    """Return a row per sample in valid blocks, and one with `problem` and `block` per invalid block."""
    field_names = sample_columns(kind)[:-1]
    is_valid = col("problem").isNull()

    def extract_field(name: str) -> Column:
        text = col("tag")[f"@{name}"]
        return (
            parse_decimal(text) if is_numeric_field(name) and not raw else text
        ).alias(name)

    return (
        _read_blocks(spark, path, {kind: field_names})
        .select(
            "trace",
            col("time_text" if raw else "time_s").alias("time_s"),
            *_problem_columns(),
            when(is_valid, col(kind)).alias("tags"),
        )
        .select("*", posexplode_outer("tags").alias("place", "tag"))
        .filter(col("place").isNotNull() | ~is_valid)
        .select("trace", *map(extract_field, field_names), "time_s", "problem", "block")
    )


def scan_all_samples(spark: SparkSession, path: str) -> DataFrame:
    """Scan vehicles and persons in a single parse, like `scan_samples` with `raw`.

    See `union_vehicles_and_persons`.
    """
    attributes = {kind: sample_columns(kind)[:-1] for kind in ROAD_COLUMN_BY_KIND}
    tag_schema = ", ".join(f"{name} string" for name in ("id", *MEASURES, "road"))
    tags = concat(
        *[col(kind).cast(f"array<struct<{tag_schema}>>") for kind in attributes]
    )
    is_valid = col("problem").isNull()
    kind = when(col("place") < col("n_vehicles"), "vehicle").when(is_valid, "person")
    return (
        _read_blocks(spark, path, attributes)
        .select(
            "trace",
            col("time_text").alias("time_s"),
            *_problem_columns(),
            size("vehicle").alias("n_vehicles"),
            when(is_valid, tags).alias("tags"),
        )
        .select("*", posexplode_outer("tags").alias("place", "tag"))
        .filter(col("place").isNotNull() | ~is_valid)
        .select("trace", kind.alias("kind"), "tag.*", "time_s", "problem", "block")
    )


def scan_timesteps(spark: SparkSession, path: str) -> DataFrame:
    """Return the sample counts of each block; invalid blocks have `problem` and `block` set."""
    return _read_blocks(
        spark, path, {kind: ["id"] for kind in ROAD_COLUMN_BY_KIND}
    ).select(
        "trace",
        "time_s",
        *[
            array_size(kind).cast("long").alias(f"n_{kind}s")
            for kind in ROAD_COLUMN_BY_KIND
        ],
        *_problem_columns(),
    )


def _filter_valid_rows(scanned: DataFrame, skip_bad: bool) -> DataFrame:
    message = format_string("%s in trace %s: %.200s", "problem", "trace", "block")
    on_invalid = lit(False) if skip_bad else raise_error(message).cast("boolean")
    predicate = when(col("problem").isNull(), True).otherwise(on_invalid)
    return scanned.filter(predicate).drop("problem", "block")


def read_fcd_vehicles(
    spark: SparkSession, path: str, raw: bool = False, skip_bad: bool = False
) -> DataFrame:
    """Read one row per `<vehicle>`, with the time of its timestep.

    `raw` keeps numbers as strings. An invalid block raises an error unless `skip_bad` is set.
    """
    return _filter_valid_rows(scan_samples(spark, path, "vehicle", raw), skip_bad)


def read_fcd_persons(
    spark: SparkSession, path: str, raw: bool = False, skip_bad: bool = False
) -> DataFrame:
    """Read one row per `<person>`; see `read_fcd_vehicles`."""
    return _filter_valid_rows(scan_samples(spark, path, "person", raw), skip_bad)


def read_fcd_timesteps(
    spark: SparkSession, path: str, skip_bad: bool = False
) -> DataFrame:
    """Read one row per `<timestep>`, including empty and duplicate ones."""
    return _filter_valid_rows(scan_timesteps(spark, path), skip_bad)
