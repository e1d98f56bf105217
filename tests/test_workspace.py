import pytest

from tickbars.session import session_setting
from tickbars.sources.tables import overwrite_table
from tickbars.workspace import SHARED_DIR_SETTING, materialize, scratch_scope


@pytest.fixture
def shared(spark, tmp_path):
    with (
        session_setting(
            spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
        ),
        session_setting(spark, SHARED_DIR_SETTING, str(tmp_path)),
    ):
        yield tmp_path


def test_materialize_writes_to_shared_directory(spark, shared):
    table = materialize(spark.range(5))
    assert table.count() == 5
    assert all(str(shared) in file for file in table.inputFiles())


def test_scratch_scope_deletes_only_tables_created_in_scope(spark, shared):
    existing_table = materialize(spark.range(5))
    existing_paths = set(shared.iterdir())
    with pytest.raises(InterruptedError), scratch_scope(spark):
        assert materialize(existing_table).count() == 5
        raise InterruptedError
    assert set(shared.iterdir()) == existing_paths
    assert existing_table.count() == 5


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_overwrite_table_rejects_target_with_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(ValueError, match="no output of a job"):
        overwrite_table(spark.range(5), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_overwrite_table_rejects_target_with_different_columns(spark, tmp_path):
    overwrite_table(spark.range(5).toDF("other"), str(tmp_path))
    with pytest.raises(ValueError, match="other columns"):
        overwrite_table(spark.range(3), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 5
