"""The stream work folder: shared storage on a cluster, a local fallback only in local mode."""

from __future__ import annotations

import pytest

from gridpulse.streaming.runner import work_root


class _Conf:
    def __init__(self, values):
        self._values = values

    def get(self, key, default=None):
        return self._values.get(key, default)


class _Context:
    def __init__(self, master, values, checkpoint_dir=None):
        self.master = master
        self._conf = _Conf(values)
        self._checkpoint_dir = checkpoint_dir

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._checkpoint_dir


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_configured_folder_is_used():
    session = _Session(_Context("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"}))
    assert work_root(session) == "hdfs://nn/shared/ckpt"


def test_cluster_session_without_setting_fails():
    session = _Session(_Context("spark://master:7077", {}))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(session)


def test_existing_checkpoint_dir_is_used():
    session = _Session(_Context("k8s://api", {}, checkpoint_dir="s3a://bucket/ckpt/"))
    assert work_root(session) == "s3a://bucket/ckpt"


def test_local_session_uses_the_setting_first(spark):
    context = spark.sparkContext
    expected = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    assert work_root(spark) == expected.rstrip("/")
