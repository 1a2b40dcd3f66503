"""Batch jobs that generate the four text audit reports from CSV directories or XML traces."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wheeltrack import storage
from wheeltrack.operators.line_audits import LINE_AUDITS, parse_lines
from wheeltrack.plans.convert import convert_traces, get_records_dir
from wheeltrack.plans.resume import bind_output_to_inputs
from wheeltrack.session import run_concurrently
from wheeltrack.sources.reports import read_report, write_report
from wheeltrack.sources.text_files import read_lines


def get_report_dir(output: str) -> str:
    return f"{output}/report"


def audit_csv(
    spark: SparkSession,
    kind: str,
    source: str,
    output: str,
    replace: bool = False,
    single_file: bool = True,
) -> None:
    """Run the `lanes`, `stuck`, `gaps` or `jumps` audit on a directory of vehicle CSV files.

    All files are treated as one recording. Writes findings to `report/` and rejected lines to
    `quarantine/`.
    """
    mode = storage.resolve_save_mode(spark, output, replace, source)
    _run_line_audits(read_lines(spark, source), {kind: output}, mode, single_file)


def _run_line_audits(
    lines: DataFrame,
    output_by_kind: Mapping[str, str],
    mode: str,
    single_file: bool = False,
    per: Sequence[str] = (),
) -> None:
    """Parse and materialize the lines once, then run each audit and write to its own directory.

    The report is written last, so a complete report implies a complete audit.
    """
    parsed = storage.materialize(
        parse_lines(lines.select(*per, "path", "line"), output_by_kind)
    )

    def run_audit(kind: str, output: str) -> None:
        audit = LINE_AUDITS[kind]
        storage.save(
            audit.rejects(parsed, *per, "path"), f"{output}/quarantine", mode, "json"
        )
        findings = audit.find(audit.samples(parsed, *per), per=per)
        write_report(findings, kind, get_report_dir(output), single_file, mode, per)

    try:
        run_concurrently(
            lines.sparkSession,
            *[partial(run_audit, *item) for item in output_by_kind.items()],
        )
    finally:
        storage.release_materialized(parsed)


def audit_traces(spark: SparkSession, source: str, output: str) -> list[str]:
    """Convert XML traces, then run all four audits on each trace's converted vehicle records.

    Writes `records/` and one directory per audit, and returns the names of the stages that ran.
    Rerunning with the same arguments skips completed stages. If a stage fails, its error is raised
    after the other stages finish.
    """
    bind_output_to_inputs(spark, [source], output)
    stages = []
    if not storage.is_write_complete(spark, get_records_dir(output)):
        convert_traces(spark, source, output)
        stages.append("convert")
    pending = [
        kind
        for kind in LINE_AUDITS
        if not storage.is_write_complete(spark, get_report_dir(f"{output}/{kind}"))
    ]
    if pending:
        vehicles_dir = get_records_dir(output, "vehicle")
        storage.make_folder(spark, vehicles_dir)
        output_by_kind = {kind: f"{output}/{kind}" for kind in pending}
        _run_line_audits(
            read_lines(spark, vehicles_dir), output_by_kind, "overwrite", per=["trace"]
        )
    return stages + pending


def read_trace_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read all four reports for every trace as `trace, report, line_no, line`."""
    reports = (
        read_report(spark, get_report_dir(f"{output}/{kind}"), per_trace=True).select(
            "trace", lit(kind).alias("report"), "line_no", "line"
        )
        for kind in LINE_AUDITS
    )
    return reduce(DataFrame.union, reports)
