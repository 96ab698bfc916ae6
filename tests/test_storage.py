from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, when

from tests.support import assert_rows_equal
from tillworks.schemas import PRODUCTS
from tillworks.scratch import materialize, shared_folder, temporary_intermediates
from tillworks.sources import files
from tillworks.sources.parquet import StagedDataError, read_staged, overwrite_folder
from tillworks.sources.tables import DELETED_COLUMN, AggregateTable, KeyedTable


def with_failing_columns(df):
    """Return a DataFrame with the same columns that raises an error when evaluated."""
    return df.withColumn(
        "id", when(df.id < 0, df.id).otherwise(raise_error("stopped halfway"))
    )


def test_declared_table_applies_defaults_and_rejects_unknown_columns(spark, lake):
    table = lake.declared_table(PRODUCTS)
    table.insert(spark.sql("SELECT 1.50 AS price, 'a' AS name, 1 AS id"))
    table.insert(
        spark.sql(
            "SELECT 2 AS id, 'b' AS name, 2.00 AS price, int(NULL) AS stock_quantity"
        )
    )
    with pytest.raises(ValueError, match="colour"):
        table.insert(spark.sql("SELECT 3 AS id, 'red' AS colour"))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.insert(spark.sql("SELECT 3 AS id, repeat('x', 256) AS name"))
    assert_rows_equal(
        table.read().selectExpr("id", "stock_quantity", "load_date IS NULL"),
        [(1, 0, False), (2, None, False)],
    )


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "things"), ["id"], compact_every=3)
    expected = {}
    batches = [
        [(1, "a", False), (2, "b", False), (None, "n", False), (9, None, True)],
        [(1, None, True), (None, "m", False)],
        [(1, "back", False), (2, None, False)],
        [(3, "c", False), (None, None, True)],
        [(3, "d", False)],
    ]
    for batch in batches:
        table.merge(
            spark.createDataFrame(
                batch, f"id bigint, value string, {DELETED_COLUMN} boolean"
            )
        )
        expected |= {id: (value, deleted) for id, value, deleted in batch}
        assert_rows_equal(
            table.read(),
            [(id, value) for id, (value, deleted) in expected.items() if not deleted],
        )
    assert len(table.superseded_folders()) == 4


def test_small_merges_do_not_list_or_rewrite_existing_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "list_matches", None)
    table = AggregateTable(
        spark, str(tmp_path), lambda df: df.distinct(), compact_every=3
    )
    table.replace(spark.range(50_000))
    base_files = set(table.read().inputFiles())
    for i in range(9):
        table.merge(spark.range(-i, 1, numPartitions=1))
    assert table.read().count() == 50_008
    assert (
        base_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) <= len(base_files) + 2
    )


def test_keyed_table_merge_is_atomic_and_idempotent(spark, lake):
    table = lake.keyed_table("things", "id")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.merge(with_failing_columns(spark.range(100)), "first")
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.merge(spark.range(2, 3), "first")
    table.merge(spark.range(3, 4), "first")
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_overwrite_can_read_from_its_target_and_preserves_data_on_failure(
    spark, tmp_path
):
    folder = str(tmp_path / "things")
    stored_df = overwrite_folder(spark.range(4), folder)
    stored_df = overwrite_folder(stored_df.filter("id > 1"), folder)
    with pytest.raises(PySparkException):
        overwrite_folder(with_failing_columns(stored_df), folder)
    assert_rows_equal(read_staged(spark, folder), [(2,), (3,)])


@pytest.mark.parametrize("renames_done", range(3))
def test_overwrite_interrupted_between_renames_leaves_old_or_new_rows(
    spark, tmp_path, monkeypatch, renames_done
):
    folder = str(tmp_path / "things")
    moves = iter([files.move] * renames_done)
    overwrite_folder(spark.range(1), folder)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(files, "move", lambda *args: next(moves)(*args))
        overwrite_folder(spark.range(2), folder)
    assert read_staged(spark, folder).count() == (2 if renames_done == 2 else 1)
    overwrite_folder(spark.range(3), folder)
    assert read_staged(spark, folder).count() == 3


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "orders.json").write_text("[]")
    with pytest.raises(FileExistsError):
        overwrite_folder(spark.range(1), str(tmp_path))
    assert (tmp_path / "orders.json").exists()


def test_read_staged_rejects_empty_and_partially_written_folders(spark, tmp_path):
    with pytest.raises(StagedDataError, match="no Parquet files"):
        read_staged(spark, str(tmp_path / "things"))
    spark.range(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/things")
    with pytest.raises(StagedDataError, match="half written"):
        read_staged(spark, str(tmp_path / "things"))


def test_intermediates_use_shared_folder_and_cleanup_is_scoped_to_context(spark):
    retained_file = materialize(spark.range(3)).inputFiles()[0]
    with temporary_intermediates():
        temp_file = materialize(spark.range(3)).inputFiles()[0]
    assert (
        Path(shared_folder(spark).removeprefix("file:"))
        in Path(retained_file.removeprefix("file:")).parents
    )
    assert files.exists(spark, retained_file)
    assert not files.exists(spark, temp_file)
