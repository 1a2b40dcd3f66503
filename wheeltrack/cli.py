"""Command-line interface: `python -m wheeltrack COMMAND INPUT OUTPUT`."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wheeltrack.plans.audit import audit_csv, audit_traces
from wheeltrack.plans.convert import convert_traces, fcd_to_csv, write_timestep_lists
from wheeltrack.plans.derive import (
    TRIAL_FRACTION,
    run_trial_audit,
    write_despiked_trace,
)
from wheeltrack.plans.incremental import GapFindingsStore, LaneCountLedger
from wheeltrack.plans.load import export_csv, load_csv, load_xml
from wheeltrack.plans.repair import repair_trace
from wheeltrack.plans.store import SampleStore, build_trace_store
from wheeltrack.queries import catalog
from wheeltrack.session import build_session
from wheeltrack.sources.tables import read_table
from wheeltrack.storage import save, resolve_save_mode
from wheeltrack.streaming.alerts import LiveJumpAlerts, LiveStuckAlerts
from wheeltrack.streaming.audit import LiveTraceAudit
from wheeltrack.streaming.conversion import LiveConversion
from wheeltrack.streaming.counts import LiveLaneCounts, LiveLaneWindows
from wheeltrack.streaming.vehicles import (
    LiveDeduplication,
    LiveGaps,
    LivePositions,
    LiveTrips,
)

AUDITS = {
    "lanes": "count the samples on each lane in a folder of vehicle CSV files",
    "stuck": "report vehicles with 300 or more samples at one position",
    "gaps": "report consecutive samples that are not one second apart",
    "jumps": "report samples whose distance moved and speed differ by more than 10",
}

LIVE_JOBS = {
    "audit": LiveTraceAudit,
    "convert": LiveConversion,
    "lane-counts": LiveLaneCounts,
    "lane-windows": LiveLaneWindows,
    "deduplicate": LiveDeduplication,
    "positions": LivePositions,
    "trips": LiveTrips,
    "gaps": LiveGaps,
    "stuck": LiveStuckAlerts,
    "jumps": LiveJumpAlerts,
}

Command = Callable[[SparkSession, argparse.Namespace], object]


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    convert_traces(spark, args.input, args.output)


def _convert_xml(spark: SparkSession, args: argparse.Namespace) -> None:
    fcd_to_csv(spark, args.input, args.output, args.replace)


def _write_timesteps(spark: SparkSession, args: argparse.Namespace) -> None:
    write_timestep_lists(spark, args.input, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    audit_csv(
        spark, args.command, args.input, args.output, args.replace, not args.parts_only
    )


def _print_stages(stages: Sequence[str]) -> None:
    print(f"ran: {', '.join(stages)}" if stages else "all stages were already finished")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    _print_stages(audit_traces(spark, args.input, args.output))


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = (
        f"{args.input}/{name}.parquet"
        for name in ("vehicle_samples", "vehicle_resends")
    )
    _print_stages(repair_trace(spark, *paths, args.output))


def _load_xml(spark: SparkSession, args: argparse.Namespace) -> None:
    load_xml(spark, args.input, args.output, args.kind, args.replace)


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    load_csv(spark, args.input, args.output, args.kind, args.replace)


def _read_tables(
    spark: SparkSession, args: argparse.Namespace, *names: str
) -> list[DataFrame]:
    return [read_table(spark, args.input, name) for name in names]


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    vehicles, persons = _read_tables(spark, args, "vehicle_samples", "person_samples")
    export_csv(vehicles, persons, args.output, args.replace)


def _build_store(spark: SparkSession, args: argparse.Namespace) -> None:
    build_trace_store(
        *_read_tables(spark, args, "vehicle_samples", "person_samples"), args.output
    )


def _despike(spark: SparkSession, args: argparse.Namespace) -> None:
    write_despiked_trace(*_read_tables(spark, args, "vehicle_samples"), args.output)


def _run_trial_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    run_trial_audit(
        *_read_tables(spark, args, "vehicle_samples"), args.output, args.fraction
    )


def _merge_resends(spark: SparkSession, args: argparse.Namespace) -> None:
    samples, resends = _read_tables(spark, args, "vehicle_samples", "vehicle_resends")
    store = SampleStore(spark, args.output)
    if not store.exists():
        store.create(samples)
    store.merge(resends)


def _reaudit_gaps(spark: SparkSession, args: argparse.Namespace) -> None:
    samples, resends = _read_tables(spark, args, "vehicle_samples", "vehicle_resends")
    store = GapFindingsStore(spark, args.output)
    if not store.exists():
        store.create(samples)
    print(f"{store.reaudit(samples, resends).count()} findings changed")


def _count_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    LaneCountLedger(spark, args.output).apply(
        *_read_tables(spark, args, "vehicle_samples")
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    mode = resolve_save_mode(spark, args.output, args.replace, args.input)
    save(catalog()[args.name](spark, args.input), f"{args.output}/{args.name}", mode)


def _run_live_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job = LIVE_JOBS[args.name](spark, args.input, args.output)
    if args.once:
        job.catch_up()
    else:
        job.start(processingTime=args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wheeltrack", description="Convert and audit position traces."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Command,
        summary: str,
        choices: Sequence[str] = (),
        replace_flag: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder to write")
        if replace_flag:
            subparser.add_argument(
                "--replace", action="store_true", help="replace earlier output"
            )
        return subparser

    add_command(
        "convert",
        _convert,
        "convert XML traces to CSV, line by line",
        replace_flag=False,
    )
    add_command(
        "convert-xml", _convert_xml, "convert XML traces to CSV with an XML parser"
    )
    add_command(
        "timesteps",
        _write_timesteps,
        "list each XML trace's timesteps in file order",
        replace_flag=False,
    )
    for name, summary in AUDITS.items():
        add_command(name, _report, summary).add_argument(
            "--parts-only",
            action="store_true",
            help="do not join the report into one file",
        )
    add_command(
        "audit",
        _audit,
        "convert XML traces and write all reports; resumes",
        replace_flag=False,
    )
    add_command(
        "load-xml", _load_xml, "load XML traces into a Parquet table"
    ).add_argument(
        "--kind", choices=["vehicle", "person", "timestep"], default="vehicle"
    )
    add_command(
        "load-csv", _load_csv, "load CSV files into a Parquet table"
    ).add_argument("--kind", choices=["vehicle", "person"], default="vehicle")

    add_command("export", _export, "write the sample tables as CSV folders")
    add_command(
        "store",
        _build_store,
        "store one sample per id and time, by kind and hour",
        replace_flag=False,
    )
    add_command(
        "despike",
        _despike,
        "write the vehicle samples without outliers",
        replace_flag=False,
    )
    add_command(
        "repair",
        _repair,
        "merge resends, remove outliers and fill gaps; resumes",
        replace_flag=False,
    )
    add_command(
        "trial",
        _run_trial_audit,
        "audit a sample of whole vehicles",
        replace_flag=False,
    ).add_argument(
        "--fraction",
        type=float,
        default=TRIAL_FRACTION,
        help="share of the vehicles to take",
    )
    add_command(
        "merge-resends",
        _merge_resends,
        "merge resends into a stored trace",
        replace_flag=False,
    )
    add_command(
        "reaudit-gaps",
        _reaudit_gaps,
        "update stored gap findings after resends",
        replace_flag=False,
    )
    add_command(
        "count-deliveries",
        _count_deliveries,
        "add new deliveries to lane counts",
        replace_flag=False,
    )
    add_command(
        "query",
        _run_query,
        "run a query over a folder of Parquet tables",
        list(catalog()),
    )

    watch = add_command(
        "watch",
        _run_live_job,
        "run a live job on a folder",
        list(LIVE_JOBS),
        replace_flag=False,
    )
    watch.add_argument("--every", default="1 minute", help="time between micro-batches")
    watch.add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )
    subparsers.add_parser("queries", help="list the queries and what they return")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog().items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        args.run(build_session(args.master), args)
    except (OSError, ValueError, PySparkException) as error:
        print(f"wheeltrack {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
