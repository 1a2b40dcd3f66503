"""Convert, audit and analyse vehicle and pedestrian position traces on Apache Spark."""

import sys

from pyspark import cloudpickle

from wheeltrack.operators.occupancy import lane_counts, stuck_vehicles
from wheeltrack.operators.samples import with_tick
from wheeltrack.operators.trajectory import position_jumps, step_distances, time_gaps
from wheeltrack.plans.audit import audit_csv, audit_traces
from wheeltrack.plans.convert import convert_traces, fcd_to_csv
from wheeltrack.session import build_session
from wheeltrack.sources.fcd_xml import (
    read_fcd_persons,
    read_fcd_timesteps,
    read_fcd_vehicles,
)
from wheeltrack.sources.reports import format_report, read_report, write_report
from wheeltrack.sources.sample_csv import read_trace_csv, write_trace_csv

# Pickle the few functions that run in Python workers by value, so executors do not need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "audit_csv",
    "audit_traces",
    "build_session",
    "convert_traces",
    "fcd_to_csv",
    "format_report",
    "lane_counts",
    "position_jumps",
    "read_fcd_persons",
    "read_fcd_timesteps",
    "read_fcd_vehicles",
    "read_report",
    "read_trace_csv",
    "step_distances",
    "stuck_vehicles",
    "time_gaps",
    "with_tick",
    "write_report",
    "write_trace_csv",
]
