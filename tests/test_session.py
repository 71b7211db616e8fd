"""Jobs find the shared checkpoint folder from the session."""

from brewlake.session import checkpoint_root, job_root


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = job_root(spark, "x"), job_root(spark, "x")
    assert a != b and a.startswith(root + "/brewlake/x/")


class _ClusterSession:
    """A stand-in for a cluster session that names no checkpoint folder."""

    class sparkContext:
        master = "spark://cluster:7077"

        @staticmethod
        def getCheckpointDir():
            return None

    class conf:
        @staticmethod
        def get(key, default=None):
            return default


def test_a_cluster_session_without_a_checkpoint_folder_is_refused():
    import pytest

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_ClusterSession())
