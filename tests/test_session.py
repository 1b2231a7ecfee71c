"""Settings that every job relies on."""

from __future__ import annotations

from wattcast.session import prepare_session


def test_a_task_reads_little_of_a_shuffle(spark):
    """Decoded pages take some 40 times what they take in a shuffle, and a task sorts them."""
    prepare_session(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_a_task_reads_little_of_a_file(spark):
    """Export lines are sorted before they are first combined, in the task that reads them."""
    prepare_session(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_small_files_share_a_task(spark, scratch_dir):
    """A folder of downloads holds very many small files, and a task costs more than reading one."""
    prepare_session(spark)
    for n in range(64):
        with open(f"{scratch_dir}/{n}.csv", "w") as out:
            out.write("a,b\n")
    tasks = spark.read.text(scratch_dir).rdd.getNumPartitions()
    assert tasks <= spark.sparkContext.defaultParallelism
