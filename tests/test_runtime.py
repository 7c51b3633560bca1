"""Tests for scratch directories, path resolution and atomic file writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from starmill.runtime import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    get_shared_root,
    staged,
)
from starmill.storage import Folder
from tests.support import read_files


def test_scratch_folder_uses_checkpoint_dir_and_staged_data_is_cleaned_up(spark):
    assert Path(create_scratch_folder(spark, "work").path).is_relative_to(
        spark.conf.get(CHECKPOINT_SETTING)
    )
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert not [
        name
        for name in get_shared_root(spark).subfolders()
        if name.startswith("stage-")
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("location", "uri", "path"),
    [
        ("/data/a b%20", "hdfs://host:8020/data/a b%20", "/data/a b%20"),
        ("s3a://bucket/lake/", "s3a://bucket/lake", "/lake"),
        ("file:///mounted", "file:///mounted", "/mounted"),
    ],
)
def test_location_without_scheme_uses_default_filesystem(location, uri, path):
    folder = Folder(location, "hdfs://host:8020/")
    assert (folder.uri, folder.path) == (uri, path)


def test_failed_write_leaves_no_partial_file(tmp_path):
    folder = Folder(tmp_path)
    with pytest.raises(ZeroDivisionError), folder.create("deep/a.csv") as stream:
        stream.write(b"half")
        assert not folder.exists("deep/a.csv")
        raise ZeroDivisionError
    assert read_files(folder) == {}
