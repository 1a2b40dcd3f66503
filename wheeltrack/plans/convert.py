"""Convert XML traces to CSV directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, substring_index

from wheeltrack import storage
from wheeltrack.functions.tags import extract_timestep_time
from wheeltrack.operators.conversion import QUARANTINE, extract_trace_records
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.schemas import MEASURES, ROAD_COLUMN_BY_KIND
from wheeltrack.sources.fcd_xml import scan_all_samples
from wheeltrack.sources.sample_csv import CSV_OPTIONS, CSV_WRITE_OPTIONS
from wheeltrack.sources.tables import read_partitions
from wheeltrack.sources.text_files import LINE_ORDER_COLUMNS, SPLIT_COLUMNS, read_lines

_PARTITION_COLUMNS = ("kind", "trace")
_PARSED_FIELDS = ("id", *MEASURES, "road", "time_s")


def get_records_dir(output: str, kind: str | None = None) -> str:
    return f"{output}/records" + (f"/kind={kind}" if kind else "")


def convert_traces(spark: SparkSession, source: str, output: str) -> None:
    """Convert a trace file, or a directory of traces, line by line.

    Writes `records/kind=vehicle`, `kind=person`, `kind=timestep` and `kind=quarantine` in a single
    pass, each partitioned by trace. Overwrites the records from any previous run.
    """
    storage.validate_input_path(spark, source, output)
    records = _convert_lines_to_records(spark, source)
    storage.save(
        records, get_records_dir(output), "overwrite", "text", _PARTITION_COLUMNS
    )


def _convert_lines_to_records(spark: SparkSession, source: str) -> DataFrame:
    window = SkewAwareWindow(["trace"], ["position"], chunks=SPLIT_COLUMNS)
    return extract_trace_records(read_lines(spark, source), window).select(
        "kind", "trace", "record"
    )


def read_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `convert_traces` as `trace, kind, record`, excluding quarantined rows."""
    records_dir = get_records_dir(output)
    schema = "record string, kind string, trace string"
    records = read_partitions(spark, records_dir, [records_dir], schema, "text")
    return records.filter(col("kind") != QUARANTINE).select("trace", "kind", "record")


def write_timestep_lists(spark: SparkSession, source: str, output: str) -> str:
    """Write the raw time value of each trace's timesteps, one per line in file order.

    Returns the output directory, which is partitioned by trace. The part files within each
    partition are ordered. Overwrites the lists from any previous run.
    """
    storage.validate_input_path(spark, source, output)
    lines = read_lines(spark, source).withColumn(
        "line", extract_timestep_time(col("line"))
    )
    # A global sort samples its input first, so materialize to avoid scanning the full text twice.
    timesteps = storage.materialize(lines.filter(col("line").isNotNull()))
    sorted_timesteps = timesteps.orderBy("trace", *LINE_ORDER_COLUMNS).select(
        "trace", "line"
    )
    storage.save(
        sorted_timesteps, f"{output}/timesteps", "overwrite", "text", ["trace"]
    )
    storage.release_materialized(timesteps)
    return f"{output}/timesteps"


def fcd_to_csv(
    spark: SparkSession, source: str, output: str, replace: bool = False
) -> None:
    """Convert traces with the XML parser, using the `convert_traces` layout and standard quoting.

    Use this for traces whose tags are not in the usual single-line format. Numbers keep their
    original formatting, and no timestep list is written. Each quarantined record holds the error
    reason and raw text of a malformed block.
    """
    mode = storage.resolve_save_mode(spark, output, replace, source)
    records = scan_all_samples(spark, source).withColumns(
        {
            "kind": coalesce("kind", lit(QUARANTINE)),
            "id": coalesce("problem", "id"),
            "x": coalesce("block", "x"),
        }
    )
    csv_rows = records.select(*_PARSED_FIELDS, *_PARTITION_COLUMNS)
    storage.save(
        csv_rows,
        get_records_dir(output),
        mode,
        "csv",
        _PARTITION_COLUMNS,
        **CSV_WRITE_OPTIONS,
    )


def read_parsed_records(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `fcd_to_csv`, excluding quarantined rows.

    Returns `trace`, `kind` and the eight parsed fields, all as strings.
    """
    schema = ", ".join(
        f"{name} string" for name in (*_PARSED_FIELDS, *_PARTITION_COLUMNS)
    )
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, lineSep="\n"
    )
    records = reader.csv(get_records_dir(output)).filter(col("kind") != QUARANTINE)
    return records.select("trace", "kind", *_PARSED_FIELDS)


def compare_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Count the samples extracted by both converters, or by only one, per trace and kind.

    The line-based converter tolerates malformed timesteps, while the XML parser tolerates
    nonstandard tag formatting. Samples are matched on kind, id and time, compared as strings.
    """
    record = col("record")
    line_records = _convert_lines_to_records(spark, source).filter(
        col("kind").isin(*ROAD_COLUMN_BY_KIND)
    )
    sample_keys = line_records.select(
        "trace",
        "kind",
        substring_index(record, ",", 1).alias("id"),
        substring_index(record, ",", -1).alias("time_s"),
        lit(False).alias("is_parsed"),
    )
    parsed_records = scan_all_samples(spark, source).filter(col("problem").isNull())
    sample_keys = sample_keys.union(
        parsed_records.select("trace", "kind", "id", "time_s", lit(True))
    )
    matched_count = least("n_lines", "n_parsed")
    return (
        sample_keys.groupBy("trace", "kind", "id", "time_s")
        .agg(
            count_if(~col("is_parsed")).alias("n_lines"),
            count_if("is_parsed").alias("n_parsed"),
        )
        .groupBy("trace", "kind")
        .agg(
            F.sum(matched_count).alias("n_both"),
            F.sum(col("n_lines") - matched_count).alias("n_lines_only"),
            F.sum(col("n_parsed") - matched_count).alias("n_parser_only"),
        )
    )
