"""Samples as headerless UTF-8 CSV: `id,x,y,angle,speed,pos,lane,time`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from wheeltrack import storage
from wheeltrack.functions.numbers import parse_number
from wheeltrack.schemas import is_numeric_field, sample_columns, sample_schema
from wheeltrack.sources.text_files import read_lines

# Quotes are escaped by doubling, as in RFC 4180, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "false",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keeps each file small enough for one task, since `multiline` reads are not splittable.
ROWS_PER_FILE = 2_000_000

# The writer quotes a first field that starts with the comment character. Use that to quote a
# leading byte order mark, which readers would otherwise strip at the start of a file.
CSV_WRITE_OPTIONS = CSV_OPTIONS | {
    "emptyValue": "",
    "comment": "\N{BYTE ORDER MARK}",
    "maxRecordsPerFile": ROWS_PER_FILE,
}

# Matches the next field and its trailing comma. A field is quoted or does not start with a quote.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def write_trace_csv(samples: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the eight fields of vehicle samples, or of person samples if there is no `lane`."""
    kind = "vehicle" if "lane" in samples.columns else "person"
    storage.save(
        samples.select(sample_columns(kind)), path, mode, "csv", **CSV_WRITE_OPTIONS
    )


def read_trace_csv(
    spark: SparkSession,
    path: str,
    kind: str = "vehicle",
    raw: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read trusted CSV by field position, failing on a malformed line.

    `raw` keeps numbers as strings. `multiline` allows line breaks inside quoted values, at the
    cost of reading each file in a single task.
    """
    reader = spark.read.schema(sample_schema(kind, raw)).options(
        **CSV_OPTIONS, mode="FAILFAST"
    )
    return reader.csv(path, multiLine=multiline, lineSep="\n" if multiline else None)


def scan_trace_csv(spark: SparkSession, path: str, kind: str = "vehicle") -> DataFrame:
    """Read untrusted CSV as one row per line; invalid rows have `problem` and `line` set.

    Spark's CSV source skips blank lines and tolerates malformed quoting, so the lines are split
    here and each field is validated against the declared schema.
    """
    field_names = sample_columns(kind)
    line = col("line")
    fields = when(
        line.contains('"'),
        regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN)),
    ).otherwise(split(line, ",", len(field_names) + 1))
    numeric_names = [name for name in field_names if is_numeric_field(name)]
    problem = coalesce(
        when(size("fields") < len(field_names), "too few fields or broken quoting"),
        *[
            when(col(f"{name}_text").isNotNull() & col(name).isNull(), f"bad {name}")
            for name in numeric_names
        ],
    )
    return (
        read_lines(spark, path)
        .withColumn("fields", fields)
        .withColumns(
            {
                f"{name}_text": _unquote_field(get("fields", i))
                for i, name in enumerate(field_names)
            }
        )
        .withColumns(
            {
                name: (parse_number if name in numeric_names else col)(f"{name}_text")
                for name in field_names
            }
        )
        .select("path", *field_names, problem.alias("problem"), "line")
        .withColumn("line", when(col("problem").isNotNull(), line))
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
