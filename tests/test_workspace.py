from ridelake.plans.workspace import new_work_folder, shared_folder


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = "file:" + folder


class _Conf:
    def get(self, key, default=None):
        return "/warehouse" if key == "spark.sql.warehouse.dir" else default


class _Session:
    """A stand-in exposing only what the work-folder lookup reads."""

    def __init__(self, master, folder=None):
        self.sparkContext = _Context(master, folder)
        self.conf = _Conf()


def test_uses_the_sessions_checkpoint_folder():
    assert shared_folder(_Session("yarn", "hdfs://nn/ckpt/app-1/")) == "hdfs://nn/ckpt/app-1"
    assert new_work_folder(_Session("yarn", "hdfs://nn/ckpt"), "run").startswith("hdfs://nn/ckpt/ridelake/run-")


def test_a_session_without_one_gets_one_beside_its_tables():
    for master in ("local[4]", "spark://master:7077"):
        session = _Session(master)
        assert shared_folder(session) == "file:/warehouse/_checkpoints"
        assert session.sparkContext.folder == "file:/warehouse/_checkpoints"
