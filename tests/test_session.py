"""The work folder: taken from the session's checkpoint setting, else inside the
warehouse that driver and executors share."""

from loglens import session


class _Conf:
    def __init__(self, settings):
        self.settings = settings

    def get(self, key, default=None):
        return self.settings.get(key, default)


class _Context:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    """A stand-in session with the given settings."""

    def __init__(self, **settings):
        self.conf = _Conf({k.replace("_", "."): v for k, v in settings.items()})
        self.sparkContext = _Context()


def test_uses_session_setting(spark):
    assert session.work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_without_setting_uses_the_shared_warehouse():
    s = _Session(spark_sql_warehouse_dir="hdfs://store/warehouse/")
    first = session.work_root(s)
    assert first.startswith("hdfs://store/warehouse/")
    assert s.sparkContext.getCheckpointDir().startswith(first)


def test_runs_within_a_second_sort_by_time(spark):
    runs = [session.new_run_dir(spark, "job") for _ in range(50)]
    assert runs == sorted(runs) and len(set(runs)) == 50
