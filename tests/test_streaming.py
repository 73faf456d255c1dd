"""Streaming jobs resume after a stop: waves landing between runs are processed once, and the
final results equal the batch answers over all waves."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from mdrecon.plans import extracts
from mdrecon.sources.tables import MigrationTables
from mdrecon.streaming import extracts as streams
from mdrecon.streaming import jobs


def land_waves(data_dir: str, landing: str, waves) -> None:
    """Copy the material extract rows of the given waves into the landing folder, one file per
    wave, the way an extraction tool delivers them."""
    table = pq.read_table(os.path.join(data_dir, "src_mara.parquet"))
    ids = table.column("batch_id").to_pylist()
    os.makedirs(landing, exist_ok=True)
    for w in waves:
        mask = [i == w for i in ids]
        pq.write_table(table.filter(mask), os.path.join(landing, f"wave-{w:03d}.parquet"))


@pytest.fixture()
def landing(tmp_path, sf_small):
    folder = str(tmp_path / "landing")
    land_waves(sf_small, folder, range(1, 9))
    return folder


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_reconciliation_resumes(spark, sf_small, landing, tmp_path):
    mara = MigrationTables(spark, sf_small).mara
    out = str(tmp_path / "waves")
    first = jobs.run_incremental_reconciliation(spark, landing, mara, out)
    assert sorted(r.batch_id for r in first.collect()) == list(range(1, 9))
    land_waves(sf_small, landing, range(9, 25))
    again = jobs.run_incremental_reconciliation(spark, landing, mara, out)
    still = jobs.run_incremental_reconciliation(spark, landing, mara, out)
    batch = jobs.incremental_reconciliation(spark, sf_small)
    assert _sorted(again) == _sorted(batch) == _sorted(still)


def test_missing_stream_has_no_duplicates_after_restart(spark, sf_small, landing, tmp_path):
    mara = MigrationTables(spark, sf_small).mara
    out = str(tmp_path / "missing")
    jobs.run_missing_in_target(spark, landing, mara, out)
    land_waves(sf_small, landing, range(9, 25))
    got = jobs.run_missing_in_target(spark, landing, mara, out)
    got = jobs.run_missing_in_target(spark, landing, mara, out)
    expected = jobs.streaming_missing_in_target(spark, sf_small)
    assert _sorted(got) == _sorted(expected)


def test_snapshot_does_not_depend_on_arrival_order(spark, sf_small, tmp_path):
    folder = str(tmp_path / "late-first")
    land_waves(sf_small, folder, range(24, 12, -1))
    out = str(tmp_path / "snapshot")
    jobs.run_latest_snapshot(spark, folder, out)
    land_waves(sf_small, folder, range(1, 13))
    got = jobs.run_latest_snapshot(spark, folder, out)
    expected = extracts.source_latest_snapshot(spark, sf_small)
    assert _sorted(got) == _sorted(expected)


def test_dedup_and_counts_resume(spark, sf_small, landing, tmp_path):
    out = str(tmp_path / "dedup")
    jobs.run_dedup(spark, landing, out)
    land_waves(sf_small, landing, range(9, 25))
    got = jobs.run_dedup(spark, landing, out)
    assert _sorted(got) == _sorted(jobs.streaming_dedup(spark, sf_small))
    counts_out = str(tmp_path / "counts")
    part = jobs.run_row_counts(spark, {"MARA": landing}, counts_out)
    assert part.count() == 24


def test_wave_scorecard_matches_batch_scorecard(spark, sf_small, landing, tmp_path):
    mara = MigrationTables(spark, sf_small).mara
    out = str(tmp_path / "card")
    jobs.run_batch_scorecard(spark, landing, mara, out)
    land_waves(sf_small, landing, range(9, 25))
    got = jobs.run_batch_scorecard(spark, landing, mara, out)
    assert _sorted(got) == _sorted(jobs.streaming_batch_scorecard(spark, sf_small))


def _fail_once_after_writing(monkeypatch, batch: int) -> None:
    """Let the next stream stop when micro-batch ``batch`` is written but not yet committed."""
    start = streams.start_batches

    def start_failing(df, write, *args, **kwargs):
        def write_then_fail(rows, batch_id):
            write(rows, batch_id)
            if batch_id == batch:
                raise RuntimeError("stopped before the commit")

        monkeypatch.setattr(streams, "start_batches", start)
        return start(df, write_then_fail, *args, **kwargs)

    monkeypatch.setattr(streams, "start_batches", start_failing)


def test_waves_are_stored_apart_and_survive_a_failure(spark, sf_small, landing, tmp_path,
                                                      monkeypatch):
    mara, out = MigrationTables(spark, sf_small).mara, str(tmp_path / "failing")
    _fail_once_after_writing(monkeypatch, 2)
    with pytest.raises(Exception, match="stopped before the commit"):
        jobs.run_incremental_reconciliation(spark, landing, mara, out, max_files_per_trigger=1)
    stored = {f for f in os.listdir(f"{out}/output") if f.startswith("batch_id=")}
    assert len(stored) == 3
    got = jobs.run_incremental_reconciliation(spark, landing, mara, out, max_files_per_trigger=1)
    expected = jobs.incremental_reconciliation(spark, sf_small).where("batch_id <= 8")
    assert _sorted(got) == _sorted(expected)


def test_snapshot_table_has_one_row_per_material(spark, sf_small, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "landing"), str(tmp_path / "snapshot")
    for waves in (range(13, 25), range(1, 13)):
        land_waves(sf_small, folder, waves)
        _fail_once_after_writing(monkeypatch, 0 if 24 in waves else 1)
        with pytest.raises(Exception, match="stopped before the commit"):
            jobs.run_latest_snapshot(spark, folder, out)
        jobs.run_latest_snapshot(spark, folder, out)
        stored = spark.read.parquet(f"{out}/output/snapshot")
        assert stored.count() == stored.select("matnr").distinct().count()
    assert _sorted(jobs.read_snapshot(spark, out)) == _sorted(
        extracts.source_latest_snapshot(spark, sf_small))


def test_half_replaced_snapshot_is_completed_on_replay(spark, tmp_path):
    # rows made up for the test
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    folder = str(tmp_path / "t")

    def latest(df):
        return df.groupBy("k").agg({"v": "max"}).toDF("k", "v")

    # the merged rows of micro-batch 0 are there, but the table lacks them
    rows.selectExpr("*", "pmod(hash(k), 64) AS bucket").write.parquet(f"{folder}/merged/0")
    streams.snapshot_writer(folder, "k string, v int", "k", latest)(rows, 0)
    assert _sorted(spark.read.parquet(f"{folder}/snapshot").select("k", "v")) == [("a", 1), ("b", 2)]
