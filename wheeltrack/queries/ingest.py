"""Queries that convert, load and export samples as XML and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from wheeltrack.plans.convert import (
    compare_conversions,
    convert_traces,
    fcd_to_csv,
    read_parsed_records,
    read_records,
    write_timestep_lists,
)
from wheeltrack.plans.load import export_csv, load_csv, load_xml, read_export
from wheeltrack.queries import inputs
from wheeltrack.queries import sql_parts as sql
from wheeltrack.sources.reports import read_report


def trace_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert XML traces line by line into vehicle and person CSV and a list of timesteps."""
    output_path = inputs.new_output_path(spark)
    convert_traces(spark, inputs.stage_trace_files(spark, data_dir), output_path)
    return inputs.with_trace_id(read_records(spark, output_path))


_CLASSIFIED_LINES = """
WITH matched AS (
    SELECT trace_id, line_no,
        regexp_extract(line, '<vehicle id="(.+)" x="(.+)" y="(.+)" angle="(.+)" type=".+" '
            || 'speed="(.+)" pos="(.+)" lane="(.+)" slope=".+"/>',
            ['id', 'x', 'y', 'angle', 'speed', 'pos', 'road']) AS vehicle,
        regexp_extract(line, '<person id="(.+)" x="(.+)" y="(.+)" angle="(.+)" '
            || 'speed="(.+)" pos="(.+)" edge="(.+)" slope=".+"/>',
            ['id', 'x', 'y', 'angle', 'speed', 'pos', 'road']) AS person,
        regexp_extract(line, '<timestep time="(.+)">', 1) AS step
    FROM trace_lines
), classified AS (
    SELECT *, if(vehicle.id != '', vehicle, person) AS tag,
        CASE WHEN vehicle.id != '' THEN 'vehicle' WHEN person.id != '' THEN 'person'
             WHEN step != '' THEN 'timestep' END AS kind
    FROM matched
)"""

TRACE_TO_CSV_SQL = f"""{_CLASSIFIED_LINES}, timed AS (
    SELECT *, last_value(if(kind = 'timestep', step, NULL) IGNORE NULLS)
        OVER (PARTITION BY trace_id ORDER BY line_no) AS time_text
    FROM classified
), records AS (
    SELECT trace_id, kind, if(kind = 'timestep', [step], [tag.id, tag.x, tag.y, tag.angle,
        tag.speed, tag.pos, tag.road, coalesce(time_text, 'empty')]) AS fields
    FROM timed WHERE kind IS NOT NULL
)
SELECT trace_id, kind, array_to_string(fields, ',') AS record FROM records
WHERE NOT regexp_matches(array_to_string(fields, ''), '[,"]')
"""


def ordered_timestep_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trace's timestep values in line order and read them back."""
    source_dir = inputs.stage_trace_files(spark, data_dir)
    timesteps_df = read_report(
        spark,
        write_timestep_lists(spark, source_dir, inputs.new_output_path(spark)),
        True,
    )
    return inputs.with_trace_id(timesteps_df.toDF("trace", "step_no", "time_text"))


ORDERED_TIMESTEP_LIST_SQL = f"""{_CLASSIFIED_LINES}
SELECT trace_id, row_number() OVER (PARTITION BY trace_id ORDER BY line_no) AS step_no,
    step AS time_text
FROM classified WHERE kind = 'timestep'
"""


def _load_xml(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    source_dir = inputs.stage_trace_files(spark, data_dir, whole_timesteps=True)
    return inputs.with_trace_id(
        load_xml(spark, source_dir, inputs.new_output_path(spark), kind)
    )


def xml_vehicle_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed vehicle samples from the traces with the XML parser."""
    return _load_xml(spark, data_dir, "vehicle")


def xml_person_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed person samples from the traces with the XML parser."""
    return _load_xml(spark, data_dir, "person")


def xml_timesteps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every well-formed timestep with its vehicle and person counts."""
    return _load_xml(spark, data_dir, "timestep")


def xml_parsed_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trace to quoted CSV with the XML parser and read its fields back as strings."""
    output_path = inputs.new_output_path(spark)
    source_dir = inputs.stage_trace_files(spark, data_dir, whole_timesteps=True)
    fcd_to_csv(spark, source_dir, output_path)
    return inputs.with_trace_id(read_parsed_records(spark, output_path))


def conversion_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the line-by-line and XML parser conversions per trace for unmatched samples."""
    source_dir = inputs.stage_trace_files(spark, data_dir, whole_timesteps=True)
    return inputs.with_trace_id(compare_conversions(spark, source_dir))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle CSV files into a typed table, quarantining malformed lines."""
    samples_df = load_csv(
        spark, inputs.stage_csv_files(spark, data_dir), inputs.new_output_path(spark)
    )
    file_id = substring_index(substring_index("path", "/file_id=", -1), "/", 1)
    return samples_df.select(file_id.cast("long").alias("file_id"), "*").drop("path")


CSV_TYPED_LOAD_SQL = f"""
WITH fields AS (
    SELECT file_id, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS f
    FROM vehicle_csv_lines
    WHERE regexp_matches(line || ',', '^(("([^"]|"")*"|[^",][^,]*|),){{8}}')
)
SELECT file_id, f[1] AS id, f[2]::DOUBLE AS x, f[3]::DOUBLE AS y, f[4]::DOUBLE AS angle,
    f[5]::DOUBLE AS speed, f[6]::DOUBLE AS pos, f[7] AS lane, f[8]::DOUBLE AS time_s
FROM fields
WHERE list_bool_and([n IS NULL OR regexp_full_match(n, '{sql.DECIMAL_PATTERN}|NaN|-?Infinity')
    FOR n IN f[2:6] || [f[8]]])
"""


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export vehicle and person samples to CSV directories and read them back."""
    output_path = inputs.new_output_path(spark)
    export_csv(
        inputs.read_vehicles(spark, data_dir),
        inputs.read_persons(spark, data_dir),
        output_path,
    )
    return read_export(spark, output_path)


CSV_EXPORT_ROUNDTRIP_SQL = """
SELECT 'vehicle' AS kind, nullif(id, '') AS id, x, y, angle, speed, pos,
    nullif(lane, '') AS road, time_s
FROM vehicle_samples
UNION ALL
SELECT 'person', nullif(id, ''), x, y, angle, speed, pos, nullif(edge, ''), time_s
FROM person_samples
"""
