from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratehouse.session import pin, make_scratch_path, session_setting, get_shared_folder


def make_fake_cluster_session(conf):
    """Return a fake SparkSession with a YARN master and the given config."""
    sc = SimpleNamespace(master="yarn", folder=None)
    sc.getCheckpointDir = lambda: sc.folder
    sc.setCheckpointDir = lambda checkpoint_dir: setattr(sc, "folder", checkpoint_dir)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert make_scratch_path(session, "trial").startswith("hdfs:///shared/trial-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_pin_writes_files_to_checkpoint_dir(spark):
    checkpointed_df = pin(spark.range(10))
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*/part-*")
    )
    assert checkpointed_df.count() == 10


def test_session_setting_resets_on_exit_and_respects_user_config(spark, configure):
    key = "spark.sql.files.openCostInBytes"
    with session_setting(spark, key, "4k"):
        assert spark.conf.get(key) == "4k"
    assert spark.conf.get(key, None) is None
    configure({key: "2m"})
    with session_setting(spark, key, "4k"):
        assert spark.conf.get(key) == "2m"
