"""Where checkpoints may go, and how many partitions shuffles get."""

from types import SimpleNamespace

import pytest

from churnlens import session
from churnlens.plans import modeling
from churnlens.session import SHUFFLE_CONF, WORK_DIR_CONF, ensure_checkpoint_dir, partitions_for
from churnlens.sources.store import Store
from churnlens.sources.tables import Tables


def _session(master, **settings):
    """A stand-in for a session on a cluster, which a test can't start."""
    context = SimpleNamespace(master=master, folder=None, getConf=lambda: settings)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master, settings, folder", [
    ("local[8]", {"spark.sql.warehouse.dir": "file:/w"}, "file:/w/churnlens/_checkpoints"),
    ("yarn", {"spark.sql.warehouse.dir": "hdfs://n/w"}, "hdfs://n/w/churnlens/_checkpoints"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/w", "spark.checkpoint.dir": "file:/shared"}, "file:/shared"),
    ("yarn", {"spark.sql.warehouse.dir": "file:/w", WORK_DIR_CONF: "file:/shared"}, "file:/shared/_checkpoints"),
])
def test_checkpoints_go_to_a_shared_folder(master, settings, folder):
    assert ensure_checkpoint_dir(_session(master, **settings)) == folder


@pytest.mark.parametrize("master", ["yarn", "spark://n:7077", "local-cluster[3,2,1024]"])
def test_own_disks_of_a_cluster_are_refused(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session(master, **{"spark.sql.warehouse.dir": "file:/w"}))


def test_shuffles_get_partitions_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 100)
    before = spark.conf.get(SHUFFLE_CONF)
    with pytest.raises(KeyError), partitions_for(spark, 4_901):
        assert spark.conf.get(SHUFFLE_CONF) == "50"
        raise KeyError
    with partitions_for(spark, 1):
        assert spark.conf.get(SHUFFLE_CONF) == before
    assert spark.conf.get(SHUFFLE_CONF) == before


def test_tables_are_joined_in_partitions_by_their_rows(spark, sf001, monkeypatch):
    monkeypatch.setattr(session, "PARTITION_ROWS", 10)
    seen, write = {}, Store.write

    def watched(store, name, *rest):
        seen[name] = int(spark.conf.get(SHUFFLE_CONF))
        return write(store, name, *rest)

    monkeypatch.setattr(Store, "write", watched)
    modeling.build_feature_table(spark, sf001)
    assert seen["features"] >= Tables(spark, sf001).subscribers.count() / 10
