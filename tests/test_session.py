"""Tests for the shared checkpoint directory and temporary Spark configuration defaults."""

from types import SimpleNamespace

import pytest

from fleetsentry.session import default_settings, new_run_path, get_checkpoint_dir


def test_run_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_run_path(spark, "job")
    second_path = new_run_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_missing_checkpoint_dir_raises_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_time_zone = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "Asia/Tokyo", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_time_zone,
            "7",
        )
    assert spark.conf.get(unset_key, None) is None
