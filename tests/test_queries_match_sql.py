"""Compare every query that has a SQL equivalent with its reference SQL, run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, load_query_sql
from wheeltrack.queries import catalog, reports

SQL_BY_QUERY = load_query_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_as_if_huge, small_dir, odd_dir):
    """Return a future per selected comparison, run concurrently because each uses few cores."""
    datasets = {
        "recording": (spark, small_dir),
        "odd_and_skewed": (spark_as_if_huge, odd_dir),
    }

    def compare(query_name, dataset_name):
        session, data_dir = datasets[dataset_name]
        assert_matches_sql(
            catalog()[query_name](session, data_dir), SQL_BY_QUERY[query_name], data_dir
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["rows"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare, *case) for case in selected_cases}


@pytest.mark.parametrize("rows", ["recording", "odd_and_skewed"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(comparisons, name, rows):
    comparisons[name, rows].result()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jump_report_values_and_text(spark, request, as_if_huge, folder):
    data_dir = request.getfixturevalue(folder)
    report = reports.jump_report(spark, data_dir)
    assert_matches_sql(report.drop("line"), reports.JUMP_REPORT_VALUES_SQL, data_dir)
    for row in report.collect():
        prefix, distance, speed = row.line.replace(" s: ", " d: ").split(" d: ")
        assert prefix == f"{row.id} - {row.tick}"
        assert (float(distance), float(speed)) == (row.distance_m, row.speed)
