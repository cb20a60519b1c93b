import pytest

from meterflow import config


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    """A stand-in exposing only the settings the folder helpers read."""

    def __init__(self, values, context_dir=None):
        self.conf = _Conf(values)
        self.sparkContext = _Context(context_dir)


def test_shared_root_prefers_checkpoint_setting():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/", "spark.sql.warehouse.dir": "hdfs://nn/wh"})
    assert config.shared_root(s) == "hdfs://nn/shared/ckpt"


def test_shared_root_is_needed_on_a_cluster():
    s = _Session({"spark.sql.warehouse.dir": "s3a://bucket/warehouse"})
    s.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        config.shared_root(s)


def test_work_dirs_are_fresh_per_run():
    s = _Session({"spark.checkpoint.dir": "/shared"})
    a, b = config.work_dir(s, "green master"), config.work_dir(s, "green master")
    assert a != b and a.startswith("/shared/meterflow/green_master-")


def test_configure_sets_utc_and_adaptive(spark):
    config.configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
