"""Test that intermediate tables use the shared directory and that cleanup removes nothing else."""

from types import SimpleNamespace

import pytest

from shoptrail import filesystem, scratch, session
from shoptrail.sinks.csv_files import write_csv_folder
from shoptrail.sinks.tables import replace_table


@pytest.fixture
def shared(spark, tmp_path):
    """Return a Spark session that uses ``tmp_path`` as its shared checkpoint directory."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    isolated_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return isolated_session


def test_clear_workspace_removes_only_own_tables(shared, tmp_path):
    (tmp_path / "shoptrail-of-another-job").mkdir()
    assert scratch.materialize(shared.range(3), "numbers").count() == 3
    assert len(list(tmp_path.iterdir())) == 2
    scratch.clear_workspace(shared)
    assert [path.name for path in tmp_path.iterdir()] == ["shoptrail-of-another-job"]


def test_iteration_state_keeps_only_latest_table(shared, tmp_path):
    state = scratch.IterationState("loop")
    df = shared.range(1)
    for _ in range(3):
        df = state.store(df.union(df))
    assert df.count() == 8
    assert len(list(tmp_path.glob("*/*"))) == 1


def test_materialized_context_cleans_up_on_exception(shared, tmp_path):
    with pytest.raises(ZeroDivisionError), scratch.materialized(
        shared.range(1), "numbers"
    ):
        raise ZeroDivisionError
    assert not list(tmp_path.glob("*/*"))


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize("write", [replace_table, write_csv_folder])
@pytest.mark.parametrize("target", ["", "notes.txt"], ids=["folder", "file"])
def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path, write, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="left alone"):
        write(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_is_within_normalizes_paths(spark):
    assert filesystem.is_within(spark, "file:/data/shop/raw/*.gz", "/data/shop/")
    assert filesystem.is_within(spark, "/data/x/../shop", "/data/shop")
    assert not filesystem.is_within(spark, "/data/shop-raw", "/data/shop")


def test_recommended_settings_preserve_explicit_config(spark):
    tuned_session = session.apply_recommended_settings(spark.newSession())
    assert tuned_session.conf.get("spark.sql.session.timeZone") == "Pacific/Chatham"
    assert (
        tuned_session.conf.get("spark.sql.parquet.outputTimestampType")
        == "TIMESTAMP_MICROS"
    )
