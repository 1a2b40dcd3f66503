"""Streaming job that converts raw XML text and incrementally updates four audit reports per trace."""

from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
)

from wheeltrack.functions.tags import extract_timestep_time
from wheeltrack.operators.conversion import extract_trace_records
from wheeltrack.operators.line_audits import LINE_AUDITS, parse_lines
from wheeltrack.operators.lookups import look_up
from wheeltrack.operators.sequences import SkewAwareWindow
from wheeltrack.plans.audit import read_trace_reports, get_report_dir
from wheeltrack.session import run_concurrently
from wheeltrack.sources.reports import write_report
from wheeltrack.sources.segments import (
    merge_boundary_lines,
    get_complete_lines,
    to_segment_fragments,
)
from wheeltrack.sources.text_files import LINE_ORDER_COLUMNS, SPLIT_COLUMNS
from wheeltrack.sources.versioned import AppendTable, KeyedTable
from wheeltrack.storage import make_folder, materialize
from wheeltrack.streaming.job import StreamJob

VEHICLE_KEY_COLUMNS = ["trace", "vehicle"]

_FINDING_SCHEMAS = {
    "stuck": "x string, y string, lane string, n_samples long, first_tick long, last_tick long",
    "gaps": "prev_tick long, tick long",
    "jumps": "tick long, distance_m double, speed double, time_s double, x double, y double",
}


class LiveTraceAudit(StreamJob):
    """Audit traces that arrive as ordered text segments; see `wheeltrack.sources.segments`.

    The conversion state holds each trace's incomplete line and last timestep line. Lane counts are
    updated incrementally. A late timestep can change any finding for a vehicle, so findings are
    recomputed from stored samples, but only for the vehicles present in the micro-batch.

    Writes `records/` like `LiveConversion`, and `report/` and `quarantine/` in a folder per audit.
    """

    input_schema = "line string"
    input_format = "text"
    input_options = MappingProxyType({"lineSep": "\n"})

    @property
    def records(self) -> AppendTable:
        schema = "record string, kind string, trace string"
        return AppendTable(
            self.spark, f"{self.output}/records", schema, file_format="text"
        )

    @property
    def cursors(self) -> KeyedTable:
        schema = "trace string, unfinished string, timestep string"
        return KeyedTable(self.spark, f"{self.output}/cursors", schema, ["trace"])

    @property
    def lane_counts(self) -> KeyedTable:
        schema = "trace string, lane string, n_samples bigint"
        return KeyedTable(
            self.spark, f"{self.output}/lanes/counts", schema, ["trace", "lane"]
        )

    def quarantine(self, kind: str) -> AppendTable:
        return self._table(
            f"{kind}/quarantine", "trace string, problem string, line string"
        )

    def findings(self, kind: str) -> DataFrame:
        """Return the current lane counts, or each vehicle's findings from its latest audit."""
        if kind == "lanes":
            return self.lane_counts.read()
        findings_df, audited_df = (
            table.read_versions(table.versions())
            for table in (self._found(kind), self._audited)
        )
        latest_df = audited_df.groupBy(VEHICLE_KEY_COLUMNS).agg(
            F.max("version").alias("version")
        )
        return look_up(findings_df, latest_df, latest_df.columns, "left_semi").drop(
            "vehicle", "version"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return to_segment_fragments(stream_df, self.source)

    def write(self, batch_df: DataFrame, version: int) -> None:
        self._convert(batch_df, version)
        self._audit(version)
        run_concurrently(
            self.spark, *[partial(self._report, kind) for kind in LINE_AUDITS]
        )

    def result(self) -> DataFrame:
        for kind in LINE_AUDITS:
            make_folder(self.spark, get_report_dir(f"{self.output}/{kind}"))
        return read_trace_reports(self.spark, self.output)

    def _convert(self, batch_df: DataFrame, version: int) -> None:
        fragments_df = materialize(
            batch_df.withColumn("position", monotonically_increasing_id())
        )
        cursors_df = self.cursors.read(version, matching=fragments_df.select("trace"))
        boundary_df = materialize(
            merge_boundary_lines(
                fragments_df, cursors_df.withColumnRenamed("unfinished", "line")
            )
        )
        sort_first_sentinels = [
            lit("" if name == "path" else -1) for name in LINE_ORDER_COLUMNS
        ]
        prev_timesteps_df = cursors_df.select(
            "trace", *sort_first_sentinels, "timestep"
        )
        lines_df = get_complete_lines(fragments_df, boundary_df).union(
            prev_timesteps_df
        )

        window = SkewAwareWindow(["trace"], ["position"], chunks=SPLIT_COLUMNS)
        records_df = extract_trace_records(lines_df, window).filter(
            col("position") >= 0
        )
        last_timesteps_df = (
            lines_df.filter(extract_timestep_time(col("line")).isNotNull())
            .groupBy("trace")
            .agg(max_by("line", struct(*LINE_ORDER_COLUMNS)).alias("timestep"))
        )
        incomplete_df = boundary_df.filter(~col("is_finished")).selectExpr(
            "trace", "line AS unfinished"
        )
        traces_df = fragments_df.select("trace").distinct()
        new_cursors_df = traces_df.join(incomplete_df, "trace", "left").join(
            last_timesteps_df, "trace", "left"
        )
        partition_cols = ["kind", "trace"]
        run_concurrently(
            self.spark,
            lambda: self.records.write(
                records_df.orderBy(*partition_cols, *LINE_ORDER_COLUMNS),
                version,
                partition_cols,
            ),
            lambda: self.cursors.upsert(new_cursors_df, version),
        )

    def _audit(self, version: int) -> None:
        records_df = self.records.read_versions([version]).filter(
            col("kind") == "vehicle"
        )
        # Two of the audits treat IDs like 007 and 7 as one vehicle, so these must share a key.
        vehicle_key = coalesce(col("id_integer").cast("string"), "id_text")
        parsed_df = parse_lines(records_df.selectExpr("trace", "record AS line"))
        parsed_df = parsed_df.withColumn("vehicle", vehicle_key)
        samples_table = self._table("samples", parsed_df.schema.toDDL())
        samples_table.write(parsed_df, version, ["trace"])
        new_samples_df = samples_table.read_versions([version])
        vehicles_df = materialize(new_samples_df.select(VEHICLE_KEY_COLUMNS).distinct())
        history_df = samples_table.read().join(
            vehicles_df, VEHICLE_KEY_COLUMNS, "left_semi"
        )

        def run_audit(kind: str) -> None:
            audit = LINE_AUDITS[kind]
            self.quarantine(kind).write(audit.rejects(new_samples_df, "trace"), version)
            if kind == "lanes":
                new_counts_df = audit.find(
                    audit.samples(new_samples_df, "trace"), per=["trace"]
                )
                self._add_lane_counts(new_counts_df, version)
            else:
                findings_df = audit.find(
                    audit.samples(history_df, *VEHICLE_KEY_COLUMNS),
                    per=VEHICLE_KEY_COLUMNS,
                )
                self._found(kind).write(
                    findings_df.withColumn("id", col("id").cast("string")), version
                )

        run_concurrently(
            self.spark, *[partial(run_audit, kind) for kind in LINE_AUDITS]
        )
        self._audited.write(vehicles_df, version)

    def _add_lane_counts(self, new_counts_df: DataFrame, version: int) -> None:
        table = self.lane_counts
        combined_df = new_counts_df.unionByName(
            table.read(version, matching=new_counts_df.select(table.keys))
        )
        table.upsert(
            combined_df.groupBy(table.keys).agg(F.sum("n_samples").alias("n_samples")),
            version,
        )

    def _report(self, kind: str) -> None:
        report_dir = get_report_dir(f"{self.output}/{kind}")
        write_report(
            self.findings(kind), kind, report_dir, mode="overwrite", per=["trace"]
        )

    @property
    def _audited(self) -> AppendTable:
        return self._table("audited", "trace string, vehicle string")

    def _found(self, kind: str) -> AppendTable:
        schema = f"trace string, vehicle string, id string, {_FINDING_SCHEMAS[kind]}"
        return self._table(f"{kind}/findings", schema)

    def _table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}", schema)
