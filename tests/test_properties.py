"""Test invariants that hold for any input."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from tests.builders import make_df, sample
from tests.compare import assert_same_rows, collect_rows
from wheeltrack import lane_counts, position_jumps, time_gaps
from wheeltrack.operators.diagnosis import sweep_thresholds
from wheeltrack.operators.repair import fill_gaps
from wheeltrack.queries import inputs


def test_position_jumps_are_independent_of_row_order_and_partitioning(spark, odd_dir):
    samples = inputs.read_vehicles(spark, odd_dir)
    shuffled = samples.repartition(7).sortWithinPartitions(desc("speed"))
    assert_same_rows(position_jumps(shuffled), position_jumps(samples))


def test_lane_counts_sum_to_row_count(spark, odd_dir):
    samples = inputs.read_vehicles(spark, odd_dir)
    assert (
        sum(count for _, count in collect_rows(lane_counts(samples))) == samples.count()
    )


@given(lost=st.integers(1, 48))
def test_missing_sample_is_detected_as_gap_and_filled(spark, lost):
    samples = make_df(spark, [sample("a", t, x=t / 64) for t in range(50) if t != lost])
    assert collect_rows(time_gaps(samples)) == [("a", lost - 1, lost + 1)]
    assert_same_rows(
        fill_gaps(samples), [("a", t, t / 64, 49.6, t == lost) for t in range(50)]
    )


def test_higher_threshold_never_adds_findings(spark, odd_dir):
    sweep = sorted(collect_rows(sweep_thresholds(inputs.read_vehicles(spark, odd_dir))))
    for audit in ("stuck", "jump"):
        finding_counts = [
            n_findings for name, _, n_findings, _ in sweep if name == audit
        ]
        assert finding_counts == sorted(finding_counts, reverse=True)
