"""Tests for reading and writing samples as CSV. All lines, including malformed ones, are synthetic."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.builders import make_df, sample, write_lines
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import EDGE_CASE_CSV_LINES
from wheeltrack import read_trace_csv
from wheeltrack.plans.load import export_csv, load_csv, read_export
from wheeltrack.schemas import sample_schema

text_strategy = st.none() | st.text(st.sampled_from('a0 ,"\\#\t\n\ré🚚'), max_size=5)
numbers = st.none() | st.floats()
EDGE_CASE_STRINGS = [
    "",
    " ",
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "#",
    "007",
    "null",
    "a\r\nb",
    "\n",
    ",",
    None,
]


@given(
    rows=st.lists(
        st.tuples(text_strategy, *[numbers] * 5, text_strategy, numbers), min_size=40
    )
)
@example(
    rows=[
        (a, *[None] * 5, b, None) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS
    ]
)
def test_export_round_trips(spark, tmp_path_factory, rows):
    output = str(tmp_path_factory.mktemp("export") / "csv")
    vehicles_df, persons_df = (
        make_df(spark, rows, sample_schema(kind)) for kind in ("vehicle", "person")
    )
    export_csv(vehicles_df, persons_df, output)
    expected = [
        (kind, *[None if value == "" else value for value in row])
        for kind in ("vehicle", "person")
        for row in rows
    ]
    assert sorted(map(repr, collect_rows(read_export(spark, output)))) == sorted(
        map(repr, expected)
    )


def test_export_preserves_leading_byte_order_mark(spark, tmp_path):
    id_with_bom = "\N{BYTE ORDER MARK}1"
    vehicles_df = make_df(spark, [sample(id_with_bom, 0)])
    export_csv(
        vehicles_df,
        vehicles_df.withColumnRenamed("lane", "edge"),
        str(tmp_path / "csv"),
    )
    assert (
        collect_rows(read_export(spark, str(tmp_path / "csv")).select("id"))
        == [(id_with_bom,)] * 2
    )


def test_export_overwrites_only_when_replace_is_set(spark, tmp_path):
    vehicles_df = make_df(spark, [sample("1", 0)])
    persons_df = vehicles_df.withColumnRenamed("lane", "edge")
    output = str(tmp_path / "csv")
    export_csv(vehicles_df, persons_df, output)
    with pytest.raises(FileExistsError):
        export_csv(vehicles_df, persons_df, output)
    export_csv(vehicles_df, persons_df, output, replace=True)
    assert read_export(spark, output).count() == 2


def test_strict_reader_fails_on_malformed_number(spark, tmp_path):
    path = write_lines(tmp_path / "v.csv", ["1,6.1,49.6,0,n/a,5,e1_0,0"])
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_trace_csv(spark, path).collect()
    assert read_trace_csv(spark, path, kind="person", raw=True).first().speed == "n/a"
    with pytest.raises(ValueError, match="kind must be"):
        read_trace_csv(spark, path, kind="bicycle")


def test_every_line_is_loaded_or_quarantined(spark, tmp_path):
    write_lines(tmp_path / "in/monday.csv", EDGE_CASE_CSV_LINES)
    loaded_df = load_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "out/vehicles/status=quarantine")
    ).collect()
    assert loaded_df.count() + len(quarantined_rows) == len(EDGE_CASE_CSV_LINES)
    assert all(row.path.endswith("/monday.csv") for row in quarantined_rows)
    reasons = {row.line: row.problem for row in quarantined_rows}
    for line in ("", '"open,6.1,49.6,0,0,5,e1_0,1'):
        assert reasons[line] == "too few fields or broken quoting"
    assert reasons["id,x,y,angle,speed,pos,lane,time"] == "bad x"
    assert reasons["1,6.1,49.6,0,0,5,e1_0,empty"] == "bad time_s"
    quoted_df = loaded_df.filter("id = 'a,b'").select("x", "y", "lane")
    assert_same_rows(quoted_df, [(6.1, None, 'say "hi"')])
