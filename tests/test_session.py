"""Session helpers: partition sizing and the shared work folder."""

from aeroframe.session import MB, checkpoint_root, scale_settings, work_dir


def test_scale_settings_keep_partitions_near_their_target_size():
    small = scale_settings(5 * MB, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 16 * MB
    large = scale_settings(100 * 1024**4, 8000)
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 128 * MB
    assert int(large["spark.sql.shuffle.partitions"]) == 819_200
    mid = scale_settings(1024**4, 800)
    assert int(mid["spark.sql.shuffle.partitions"]) == 8192


def test_work_dirs_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/"))
