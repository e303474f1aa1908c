"""Tests that directory listings from Spark tasks and from Hadoop are complete and identical. All files are synthetic."""

from unittest.mock import patch

import pytest

from rotunda.sources import listing
from rotunda.sources.filesystem import Location
from rotunda.sources.tables import read_landed_files
from tests.support import rows_of
from tests.test_landed_files import write_files

FILES = {
    "download/a.csv": b"a",
    "download/empty.csv": b"",
    "download/_year=2024/b.csv": b"bb",
    "download/2026-01-01/_export é.csv": b"ccc",
    "download/2026-01-01/deep/_drafts/d.csv": b"dddd",
    "download/2026-01-02/e.csv._COPYING_": b"e",
    "download/.trash/f.csv": b"f",
}


@pytest.mark.parametrize("in_tasks", [True, False])
def test_list_files_matches_recursive_walk(spark, tmp_path, in_tasks):
    data_dir = tmp_path / "in %41"
    source_dir = f"{write_files(data_dir, FILES | {'download/.gone.csv.crc': b'crc'})}/source_files"
    (data_dir / "source_files/nothing").mkdir()
    expected = sorted(Location(spark, source_dir).files())
    assert len(expected) == len(FILES)
    with patch.object(listing, "tasks_can_reach", return_value=in_tasks), patch.object(
        listing, "FILES_PER_WRITE", 4
    ):
        assert rows_of(listing.list_files(spark, source_dir)) == expected
        assert rows_of(listing.list_files(spark, f"{source_dir}/nothing")) == []


def test_finds_files_skipped_by_spark_without_driver_side_listing(spark, tmp_path):
    with patch.object(Location, "files", side_effect=AssertionError):
        content_by_path = dict(
            rows_of(
                read_landed_files(spark, write_files(tmp_path, FILES), "download"),
                "file_path",
                "file_bytes",
            )
        )
    assert content_by_path == FILES | {
        "download/2026-01-02/e.csv._COPYING_": None,
        "download/.trash/f.csv": None,
    }
