import pytest
from pyspark.errors import PySparkException

from tallyfit.sources.store import SnapshotTable, TableStore
from tallyfit.streaming import sums
from tests.support import write_text


def test_published_table_is_reused_without_rebuilding(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.write("numbers", spark.range(3)).count() == 3
    assert store.table("numbers", lambda: pytest.fail("built again")).count() == 3


def test_failed_write_does_not_publish_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        store.write(
            "numbers", spark.range(100).where("id < 99 OR raise_error('stop') IS NULL")
        )
    assert not store.has("numbers")
    assert store.write("numbers", spark.range(100)).count() == 100


def test_rejects_output_dir_reuse_with_changed_inputs_or_settings(spark, tmp_path):
    input_path = write_text(tmp_path / "in.txt", ["a"])
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        TableStore.for_job(spark, "job", output_dir, [input_path], settings=1)
    with pytest.raises(ValueError, match="other inputs or settings"):
        TableStore.for_job(spark, "job", output_dir, [input_path], settings=2)
    write_text(tmp_path / "in.txt", ["a", "b"])
    with pytest.raises(ValueError, match="other inputs or settings"):
        TableStore.for_job(spark, "job", output_dir, [input_path], settings=1)


def test_missing_input_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TableStore.for_job(spark, "job", f"{tmp_path}/out", [f"{tmp_path}/absent"])


def test_snapshots_apply_each_batch_once_and_in_order(spark, tmp_path):
    def append_row(previous_df):
        return spark.range(1 if previous_df is None else previous_df.count() + 1)

    snapshots = SnapshotTable(TableStore(spark, str(tmp_path)), "rows", first=8)
    assert snapshots.latest() is None
    with pytest.raises(ValueError, match="out of turn"):
        snapshots.advance(9, append_row)
    for batch_id in (8, 8, 9, 10, 9):
        snapshots.advance(batch_id, append_row)
    assert snapshots.numbers() == [8, 9, 10] and snapshots.latest().count() == 3
    for out_of_order_id in (5, 12):
        with pytest.raises(ValueError, match="out of turn"):
            snapshots.advance(out_of_order_id, append_row)


def test_retention_expires_only_snapshots_from_current_run(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    SnapshotTable(store, "rows").publish(0, lambda: spark.range(1))
    snapshots = SnapshotTable(store, "rows", keep=2)
    for batch_id in (0, 1, 2, 3, 4, 4):
        snapshots.advance(
            batch_id, lambda previous_df: previous_df.union(spark.range(1))
        )
    assert snapshots.numbers() == [0, 3, 4] and snapshots.latest().count() == 5


def test_running_sums_compaction_bounds_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sums, "FOLD_EVERY", 2)
    store = TableStore(spark, str(tmp_path))
    running_sums = sums.RunningSums(store, "id")
    for batch_id in range(7):
        running_sums.add(
            batch_id, spark.range(1).selectExpr("id", f"{batch_id}L AS total")
        )
    assert running_sums.current().collect() == [(0, 21)]
    assert (len(store.names("additions")), len(store.names("totals"))) == (4, 2)
