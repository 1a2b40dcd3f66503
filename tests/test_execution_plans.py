"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest

from tests.builders import write_lines
from wheeltrack import read_fcd_vehicles
from wheeltrack.queries import catalog


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "road_sample_counts",
        "stuck_positions",
        "time_gaps",
        "step_distances",
        "position_jumps",
        "jump_causes",
        "vehicle_scorecard",
        "trip_summaries",
        "lane_visits",
        "standstill_episodes",
        "gap_interpolation",
    ],
)
def test_audits_shuffle_once_and_use_no_python_udfs(spark, tiny_dir, name):
    plan = get_executed_plan(catalog()[name](spark, tiny_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_compression_reuses_input_partitioning(spark, tiny_dir):
    assert (
        get_executed_plan(catalog()["trajectory_compression"](spark, tiny_dir)).count(
            "Exchange"
        )
        == 1
    )


def test_time_gaps_prunes_columns_and_pushes_down_filters(spark, tiny_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(catalog()["time_gaps"](spark, tiny_dir))
    assert "ReadSchema: struct<id:string,time_s:double>" in plan
    assert re.search(r"PushedFilters: \[.*IsNotNull\(id\).*LessThan\(time_s", plan)


def test_xml_is_parsed_once_and_not_shuffled(spark, tmp_path):
    path = write_lines(tmp_path / "day.xml", ['<timestep time="0"/>'])
    plan = get_executed_plan(read_fcd_vehicles(spark, path))
    assert plan.count("from_xml") == 1
    assert "Exchange" not in plan
