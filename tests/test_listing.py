"""Tests for listing directories through the Hadoop FileSystem API."""

import pytest

from reelkin.sources import files


@pytest.mark.parametrize("mounted", [False, True])
def test_lists_files_with_sizes_on_local_and_viewfs_paths(spark, tmp_path, mounted):
    (tmp_path / "a, é.csv").write_text("abc")
    (tmp_path / "_marker").touch()
    (tmp_path / "nested").mkdir()
    if mounted:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.listing.link./data", tmp_path.as_uri()
        )
    directory = "viewfs://listing/data" if mounted else str(tmp_path)
    assert {
        entry.name: entry.size for entry in files.list_entries(spark, directory)
    } == {"_marker": 0, "a, é.csv": 3}
    assert files.has_data(spark, directory) and not files.has_data(
        spark, f"{directory}/nested"
    )
    assert files.list_entries(spark, f"{directory}/absent") == []
