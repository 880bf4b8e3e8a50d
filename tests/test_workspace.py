"""Work folders come from the session's checkpoint root; a cluster without one is an error."""

from __future__ import annotations

import pytest

from podium.workspace import new_workspace, scratch_root, table_name


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.dirs = []

    def setCheckpointDir(self, path):
        self.dirs.append(path)


class _Session:
    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_root_is_the_configured_checkpoint_dir():
    assert scratch_root(_Session("hdfs://nn/shared/checkpoints/", "yarn")) == "hdfs://nn/shared/checkpoints"


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(_Session(None, "spark://cluster:7077"))


def test_local_session_gets_one_registered_folder():
    session = _Session(None, "local[4]")
    first, second = scratch_root(session), scratch_root(session)
    assert first == second and session.sparkContext.dirs == [first]


def test_workspaces_are_fresh_and_tables_stable():
    session = _Session("/shared", "yarn")
    a, b = new_workspace(session, "job"), new_workspace(session, "job")
    assert a != b and a.startswith("/shared/podium/job-")
    assert table_name("t", a) == table_name("t", a) != table_name("t", b)
