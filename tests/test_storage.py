from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from corpusml.sources.storage import (
    CHECKPOINT_SETTING,
    FileSystem,
    get_shared_folder,
    working_table,
)
from corpusml.sources.tables import spread


def create_mock_session(master, conf):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_uses_configured_checkpoint_dir():
    spark = create_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(create_mock_session(master, {}))


def test_repartitions_only_when_scan_leaves_cores_idle(spark):
    n_cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(10_000, numPartitions=n_cores)
    assert spread(balanced_df) is balanced_df
    for skewed_df in (
        balanced_df.coalesce(1),
        balanced_df.where(f"id < {10_000 // n_cores}"),
    ):
        assert (
            spread(skewed_df).select(spark_partition_id()).distinct().count() == n_cores
        )


def test_working_table_keeps_only_latest_version(spark):
    def input_files_exist(df):
        return [FileSystem(spark, path).exists(path) for path in df.inputFiles()]

    with working_table(spark, "test") as write_version:
        first_df = write_version(spark.range(3, numPartitions=1))
        second_df = write_version(first_df.select((col("id") * 2).alias("id")))
        assert (input_files_exist(first_df), input_files_exist(second_df)) == (
            [False],
            [True],
        )
        assert sorted(row.id for row in second_df.collect()) == [0, 2, 4]
    assert input_files_exist(second_df) == [False]
