from pathlib import Path
from types import SimpleNamespace

import pytest

from salesweave.storage import (
    checkpoint,
    read_json_metadata,
    scratch_table,
    shared_root,
    write_note,
)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_checkpoints_are_written_under_shared_root(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert (
        shared_root(spark).removeprefix("file:")
        in spark.sparkContext.getCheckpointDir()
    )


def test_scratch_table_is_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_table(spark.range(3)) as scratch_df:
        files = [Path(uri.removeprefix("file://")) for uri in scratch_df.inputFiles()]
        assert files and all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not files[0].parent.exists()


def test_missing_or_truncated_metadata_reads_as_none(spark, tmp_path):
    write_note(spark, f"{tmp_path}/whole.json", {"é": [1, None]})
    (tmp_path / "cut.json").write_text('{"a": [1')
    metadata = [
        read_json_metadata(spark, f"{tmp_path}/{name}.json")
        for name in ("whole", "cut", "absent")
    ]
    assert metadata == [{"é": [1, None]}, None, None]
