"""Test shared folder configuration and reliable checkpoints that survive executor loss."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockwright import session


def test_work_and_checkpoint_paths_use_configured_shared_folder(spark):
    shared_folder = spark.conf.get(session.CHECKPOINT_SETTING)
    first_path, second_path = (
        session.make_work_folder_path(spark, "load") for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(f"{shared_folder}/stockwright/load_")
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_shared_folder_raises_error(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_is_written_to_files_without_executor_caching(spark):
    checkpointed_df, count = session.checkpoint_and_count(
        spark.range(50).withColumn("draw", F.uuid())
    )
    rdd = checkpointed_df._jdf.queryExecution().analyzed().rdd()
    assert count == 50
    assert rdd.getCheckpointFile().isDefined() and not rdd.getStorageLevel().isValid()
    assert checkpointed_df.collect() == checkpointed_df.collect()
