"""Test warehouse table storage and scratch space."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kinfold.limits import MAX_FOLDERS
from kinfold.sources.folders import Folder
from kinfold.sources.scratch import checkpoint, new_scratch_path, get_shared_folder
from kinfold.sources.warehouse import Warehouse
from tests.helpers import sorted_tuples


def test_transactions_are_atomic_and_isolated(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    snapshot = warehouse.save("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), warehouse.change() as transaction:
        transaction.replace("numbers", spark.range(5))
        transaction.progress["step"] = 1
        assert Warehouse(spark, str(tmp_path)).read("numbers").count() == 2
        raise ZeroDivisionError
    reopened = Warehouse(spark, str(tmp_path))
    assert (reopened.read("numbers").count(), reopened.progress("step")) == (2, None)
    reopened.save("numbers", spark.range(7))
    assert (snapshot.count(), reopened.read("numbers").count()) == (2, 7)


def test_partition_overwrite_preserves_files_of_other_partitions(spark):
    warehouse = Warehouse(spark)
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    with warehouse.change() as transaction:
        transaction.append("numbers", spark.range(4), parity)
    original_files = warehouse.read("numbers", ["even"]).inputFiles()
    with warehouse.change() as transaction:
        transaction.replace("numbers", spark.range(5, 7), parity, only=["odd"])
    assert sorted_tuples(warehouse.read("numbers")) == [(0,), (2,), (5,), (6,)]
    assert set(original_files) < set(warehouse.read("numbers", ["even"]).inputFiles())
    assert warehouse.unused_folders() == []


def test_compaction_preserves_rows_and_partitions(spark):
    warehouse = Warehouse(spark)
    with warehouse.change() as transaction:
        for row_id, partition in enumerate(["a", "a", "b"]):
            transaction.append("numbers", spark.range(row_id, row_id + 1), partition)
    warehouse.compact("numbers")
    assert sorted(warehouse.folders("numbers").values()) == ["a", "b"]
    assert sorted_tuples(warehouse.read("numbers", ["a"])) == [(0,), (1,)]
    assert sorted_tuples(spark.read.parquet(*warehouse.unused_folders())) == [
        (0,),
        (1,),
    ]


def test_auto_compaction_preserves_upserts_and_deletes(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(MAX_FOLDERS.setting, 5)
    warehouse = Warehouse(session)
    expected = dict.fromkeys(range(20_000), 0)
    base_files = warehouse.save(
        "numbers", session.range(20_000, numPartitions=1).withColumn("step", F.lit(0))
    ).inputFiles()
    for step in range(1, 13):
        *upserted_keys, deleted_key = rng.sample([None, *range(5)], 3)
        with warehouse.change() as transaction:
            transaction.upsert(
                "numbers",
                session.createDataFrame(
                    [(key, step) for key in upserted_keys], "id long, step int"
                ),
                ["id"],
            )
            transaction.delete(
                "numbers", session.createDataFrame([(deleted_key,)], "id long")
            )
        expected |= dict.fromkeys(upserted_keys, step)
        expected.pop(deleted_key, None)
        assert Counter(warehouse.read("numbers").collect()) == Counter(expected.items())
        assert len({*warehouse.folders("numbers"), *warehouse.upserts("numbers")}) <= 5
    assert set(base_files) < set(warehouse.read("numbers").inputFiles())
    warehouse.compact("numbers")
    assert not warehouse.upserts("numbers")
    assert Counter(warehouse.read("numbers").collect()) == Counter(expected.items())


def test_existing_folder_cannot_be_marked_for_cleanup(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_for_this_run()


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, tmp_path):
    first_writer, second_writer = (Warehouse(spark, str(tmp_path)) for _ in range(2))
    first_writer.save("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.save("numbers", spark.range(2))
    with pytest.raises(LookupError):
        second_writer.read("numbers")


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "test").startswith(get_shared_folder(spark))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
