"""Test persisted tables for idempotent reruns, duplicate input and recovery from failed writes."""

from contextlib import contextmanager
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.builders import make_df, sample
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from wheeltrack import lane_counts, storage, time_gaps
from wheeltrack.plans import repair
from wheeltrack.plans.derive import write_despiked_trace
from wheeltrack.plans.incremental import GAP_KEY, GapFindingsStore, LaneCountLedger
from wheeltrack.plans.store import SampleStore, build_trace_store
from wheeltrack.queries import inputs, stores
from wheeltrack.schemas import TABLE_SCHEMAS
from wheeltrack.sources import versioned
from wheeltrack.sources.tables import read_table
from wheeltrack.sources.versioned import AppendTable, KeyedTable


@contextmanager
def stopping_in(table, monkeypatch):
    """Make the next write to the table fail, leaving partial output and no _SUCCESS marker."""

    def write_partial(df, version, partition_by=()):
        writer = df.limit(5).write.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(table.folder(version))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "write", write_partial)
        yield


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_INTERVAL", 2)
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    assert table.read().isEmpty()
    batches = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": None},
        {"c": 3},
        {"a": None, "b": 4, None: 4},
    ]
    expected = {}
    for version, changes in enumerate(batches):
        rows = [(key, value, value is None) for key, value in changes.items()]
        table.upsert(
            make_df(spark, rows, "key string, value int, deleted boolean"), version
        )
        assert dict(collect_rows(table.read(before=version))) == expected
        expected = {key: value for key, value in (expected | changes).items() if value}
    assert dict(collect_rows(table.read())) == expected
    assert not any("version=1" in file for file in table.read().inputFiles())


def test_uncommitted_version_is_ignored(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    with stopping_in(table, monkeypatch):
        table.write(spark.range(9), 1)
    assert (table.read().count(), table.next_version()) == (2, 1)


def test_merge_handles_out_of_order_duplicate_and_retried_resends(
    spark, odd_dir, tmp_path, monkeypatch
):
    resends = read_table(spark, odd_dir, "vehicle_resends")
    store = SampleStore(spark, str(tmp_path))
    store.create(inputs.read_vehicles(spark, odd_dir))
    store.merge(resends.filter("resend_id >= 50"))
    with stopping_in(store.resends, monkeypatch):
        store.merge(resends.filter("resend_id < 70"))
    store.merge(resends.filter("resend_id < 70"))
    assert_matches_sql(store.read(), stores.RESEND_UPSERT_SQL, odd_dir)
    assert any("version=0" in file for file in store.read().inputFiles())
    with pytest.raises(FileExistsError):
        store.create(inputs.read_vehicles(spark, odd_dir))


def test_merge_writes_only_resends_until_compaction(spark, tmp_path, monkeypatch):
    def make_resend_df(resend_id, time_s):
        row = sample("a", time_s, resend_id=resend_id)
        return make_df(spark, [row], TABLE_SCHEMAS["vehicle_resends"])

    store = SampleStore(spark, str(tmp_path))
    store.create(make_df(spark, [sample("a", t) for t in range(500)]))
    store.merge(make_resend_df(7, 1))
    assert (store.snapshots.versions(), store.resends.read().count()) == ([0], 1)

    monkeypatch.setattr("wheeltrack.plans.store.MIN_COMPACTION_BYTES", 0)
    for resend_id in (8, 9):
        with stopping_in(store.snapshots, monkeypatch):
            store.merge(make_resend_df(resend_id, 2))
    store.merge(make_resend_df(3, 1))
    assert all("samples/version=4" in file for file in store.read().inputFiles())
    store.merge(make_resend_df(4, 1))
    assert store.read().count() == 500
    assert_same_rows(
        store.read().select("time_s", "resend_id").dropna(), [(1.0, 7), (2.0, 9)]
    )


def test_invalid_resends_are_quarantined(spark, tmp_path):
    store = SampleStore(spark, str(tmp_path))
    store.create(make_df(spark, [sample(None, 0)]))
    resends = [sample(None, 0, resend_id=1), sample("a", None, resend_id=2)]
    for _ in range(2):
        store.merge(make_df(spark, resends, TABLE_SCHEMAS["vehicle_resends"]))
    assert_same_rows(
        store.quarantine.read().select("problem"), [("no id",), ("bad time",)]
    )
    assert collect_rows(store.read().select("id", "resend_id")) == [(None, None)]


def test_ledger_counts_each_batch_exactly_once(spark, odd_dir, tmp_path, monkeypatch):
    samples = inputs.read_vehicles(spark, odd_dir)
    ledger = LaneCountLedger(spark, str(tmp_path))
    ledger.apply(samples.filter("batch_no = 0"))
    with stopping_in(ledger.applied, monkeypatch):
        ledger.apply(samples.filter("batch_no <= 2"))
    assert_same_rows(ledger.totals(), lane_counts(samples.filter("batch_no = 0")))
    for _ in range(2):
        LaneCountLedger(spark, str(tmp_path)).apply(samples)
    assert_same_rows(ledger.totals(), lane_counts(samples))
    assert_matches_sql(ledger.history(), stores.INCREMENTAL_LANE_COUNTS_SQL, odd_dir)


def test_incremental_gap_findings_match_full_recompute(spark, odd_dir, tmp_path):
    samples = inputs.read_vehicles(spark, odd_dir)
    resends = read_table(spark, odd_dir, "vehicle_resends")
    findings = GapFindingsStore(spark, str(tmp_path))
    findings.create(samples)
    assert not findings.reaudit(samples, resends).isEmpty()
    assert findings.reaudit(samples, resends).isEmpty()
    recomputed = (
        time_gaps(stores.resend_upsert(spark, odd_dir)).groupBy(GAP_KEY).count()
    )
    assert_same_rows(findings.table.read(), recomputed)


def test_incremental_resends_do_not_reopen_closed_gaps(spark, tmp_path):
    samples = make_df(spark, [sample("a", t) for t in (0, 2, 3, 5)])
    GapFindingsStore(spark, str(tmp_path)).create(samples)
    for time_s, closed_gap in ((1, (0, 2)), (4, (3, 5))):
        findings = GapFindingsStore(spark, str(tmp_path))
        changes = findings.reaudit(samples, make_df(spark, [sample("a", time_s)]))
        assert collect_rows(changes) == [("a", *closed_gap, 1, 0)]
    assert findings.table.read().isEmpty()


def test_ledger_counts_late_arriving_batch(spark, tmp_path):
    samples = make_df(spark, [sample("a", n, batch_no=n) for n in range(3)])
    ledger = LaneCountLedger(spark, str(tmp_path))
    ledger.apply(samples.filter("batch_no != 1"))
    ledger.apply(samples)
    assert collect_rows(ledger.totals()) == [("e1_0", 3)]


def test_repair_records_row_origins_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    # Synthetic faults: a wrong position that is resent, a spike, a gap and two invalid rows.
    samples = [
        sample("a", 0),
        sample("a", 1, y=50.0),
        sample("a", 2, y=51.0),
        sample("a", 4),
    ]
    resends = [sample("a", 1, resend_id=1), sample(None, 1, resend_id=2)]
    paths = [str(tmp_path / name) for name in ("samples", "resends", "out")]
    make_df(spark, [*samples, sample("a", 35), sample("a", 5, x=999.0)]).write.parquet(
        paths[0]
    )
    make_df(spark, resends, TABLE_SCHEMAS["vehicle_resends"]).write.parquet(paths[1])

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "fill_gaps", Mock(side_effect=InterruptedError))
        repair.repair_trace(spark, *paths)
    assert repair.repair_trace(spark, *paths) == ["repaired"]
    origins = {
        0: "recorded",
        1: "resent",
        2: "filled",
        3: "filled",
        4: "recorded",
        35: "recorded",
    }
    expected = [("a", tick, 6.1, 49.6, origin) for tick, origin in origins.items()]
    assert_same_rows(repair.read_repaired_trace(spark, paths[2]), expected)
    problems = spark.read.schema("problem string").parquet(
        f"{paths[2]}/*/status=quarantine"
    )
    assert_same_rows(problems, [("no id",), ("spike",), ("bad position",)])


def test_trace_store_is_overwritten_and_partitioned_by_hour(spark, tmp_path):
    vehicles = make_df(
        spark, [sample("a", 1), sample("a", 3600), sample("a", 3600, batch_no=1)]
    )
    persons = make_df(spark, [sample("p", -1), sample(None, 1)]).withColumnRenamed(
        "lane", "edge"
    )
    for _ in range(2):
        assert build_trace_store(vehicles, persons, str(tmp_path)).count() == 3
    hour_partition = spark.read.parquet(
        str(tmp_path / "samples/kind=vehicle/hour_no=1")
    )
    assert collect_rows(hour_partition.select("id", "batch_no")) == [("a", 1)]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_rows(quarantine.select("kind", "problem")) == [("person", "no id")]


def test_despiking_records_quarantine_reason(spark, tmp_path):
    rows = [
        sample("a", 0),
        sample("a", 1, y=49.7),
        sample("a", 2),
        sample("a", 3, x=999.0),
    ]
    assert write_despiked_trace(make_df(spark, rows), str(tmp_path)).count() == 2
    quarantine = spark.read.parquet(str(tmp_path / "points/status=quarantine"))
    assert_same_rows(
        quarantine.select("y", "problem"), [(49.7, "spike"), (49.6, "bad position")]
    )


def test_materialize_writes_to_shared_folder(spark):
    [file, *_] = storage.materialize(spark.range(3)).inputFiles()
    shared_dir = storage.qualify_path(spark, storage.shared_folder(spark))
    assert storage.qualify_path(spark, file).startswith(f"{shared_dir}/")


def test_release_deletes_only_materialized_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "mine"))
    source_df = spark.read.parquet(str(tmp_path / "mine"))
    materialized_df = storage.materialize(source_df)
    files = [df.inputFiles()[0] for df in (source_df, materialized_df)]
    storage.release_materialized(source_df, materialized_df)
    assert [storage.exists(spark, file) for file in files] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
