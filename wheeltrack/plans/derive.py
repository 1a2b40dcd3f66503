"""Jobs that write datasets derived from typed samples. Each overwrites its previous output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from wheeltrack.operators.diagnosis import find_all_faults, vehicle_scorecard
from wheeltrack.operators.occupancy import stuck_vehicles
from wheeltrack.operators.repair import flag_spikes
from wheeltrack.operators.samples import filter_tracked, filter_untracked
from wheeltrack.operators.trajectory import time_gaps
from wheeltrack.plans.load import write_with_quarantine
from wheeltrack.schemas import sample_columns
from wheeltrack.session import run_concurrently
from wheeltrack.sources.reports import write_report
from wheeltrack.sources.sample_csv import write_trace_csv
from wheeltrack.storage import materialize, save

TRIAL_FRACTION = 0.1


def despike_points(
    samples: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one point per vehicle and second, plus all invalid rows.

    Spikes and invalid rows are flagged with a non-null `problem`.
    """
    points = flag_spikes(samples, carried=passthrough_columns)
    flagged_points = points.withColumn("problem", when(col("is_spike"), "spike")).drop(
        "is_spike"
    )
    invalid_rows = filter_untracked(
        samples.select("id", "time_s", "x", "y", *passthrough_columns),
        need_position=True,
    )
    return flagged_points.unionByName(invalid_rows, allowMissingColumns=True)


def write_despiked_trace(samples: DataFrame, output: str) -> DataFrame:
    """Write one point per vehicle and second to `points/`, quarantining spikes and invalid rows."""
    points = despike_points(samples)
    return write_with_quarantine(points, f"{output}/points", "overwrite").drop("time_s")


def write_person_findings(persons: DataFrame, output: str) -> DataFrame:
    """Run the stuck, gap and jump audits on persons and write the results to `findings/`."""
    findings = find_all_faults(persons.withColumnRenamed("edge", "lane"))
    save(findings, f"{output}/findings", "overwrite")
    return persons.sparkSession.read.schema(findings.schema).parquet(
        f"{output}/findings"
    )


def sample_vehicles(samples: DataFrame, fraction: float = TRIAL_FRACTION) -> DataFrame:
    """Return all tracked samples for about `fraction` of the vehicles (at least one vehicle).

    Vehicles are selected by a hash of their id, so sampling is deterministic.
    """
    tracked_samples = filter_tracked(samples).select(sample_columns())
    normalized_hash = xxhash64("id") / 2.0**64 + 0.5
    return tracked_samples.filter(
        normalized_hash
        <= greatest(lit(fraction), tracked_samples.agg(F.min(normalized_hash)).scalar())
    )


def run_trial_audit(
    samples: DataFrame, output: str, fraction: float = TRIAL_FRACTION
) -> DataFrame:
    """Audit a subset of vehicles, writing their rows to `sample/` and reports to `stuck/` and `gaps/`.

    Returns the sample and finding counts for each selected vehicle.
    """
    trial_samples = materialize(sample_vehicles(samples, fraction))

    def save_report(findings: DataFrame, kind: str) -> None:
        write_report(
            findings, kind, f"{output}/{kind}", single_file=True, mode="overwrite"
        )

    scorecard, *_ = run_concurrently(
        samples.sparkSession,
        lambda: vehicle_scorecard(trial_samples),
        lambda: write_trace_csv(trial_samples, f"{output}/sample", "overwrite"),
        lambda: save_report(stuck_vehicles(trial_samples), "stuck"),
        lambda: save_report(time_gaps(trial_samples), "gaps"),
    )
    return scorecard.select("id", "n_samples", "n_stuck", "n_gaps")
