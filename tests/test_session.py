"""Where intermediate tables go, and that they can be removed."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from airlake import session


def _session(master: str):
    """A stand-in for a session without a checkpoint folder."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_a_cluster_needs_a_shared_folder():
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.shared_root(_session(master))


def test_a_local_session_gets_one_folder():
    local = _session("local[2]")
    assert os.path.isdir(session.shared_root(local))
    assert session.shared_root(local) == session.shared_root(local)


def test_intermediates_are_removed(spark, monkeypatch):
    monkeypatch.setattr(session, "_written", [])
    df = session.materialize(spark.range(5), "numbers")
    path = df.inputFiles()[0].removeprefix("file://")
    assert df.count() == 5 and os.path.exists(path)
    assert session.remove_intermediates(spark) == 1
    assert not os.path.exists(path) and session.remove_intermediates(spark) == 0
