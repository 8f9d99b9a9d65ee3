"""Where jobs write: the session's checkpoint folder, or a private one in local mode."""

import pytest

from ledgerlens.session import fresh_dir, work_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder + "/run"


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_mode_gets_a_private_folder_once():
    session = _Session("local[2]")
    first = work_dir(session)
    assert first.startswith("file:") and first == work_dir(session)
    assert fresh_dir(session, "x") != fresh_dir(session, "x")


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(_Session("yarn"))


def test_the_session_setting_wins(spark):
    assert work_dir(spark) == (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()).rstrip("/")
