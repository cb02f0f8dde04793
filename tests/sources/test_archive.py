"""Tests for byte-for-byte archiving of delivered files. The malformed bytes are synthetic."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from starmill.sources import archive
from starmill.sources.bronze import LoadAlreadyLandedError
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, snapshot_files

FILES = {
    "marked.tsv": b"\xef\xbb\xbfa\rb\r\nc\n\xff\xfe",
    "a folder/100% é.tsv.gz": gzip.compress(b"zipped\n"),
    "same.tsv": b"x\n",
    "same again.tsv": b"x\n",
    "empty.tsv": b"",
}


@pytest.fixture
def store(spark, tmp_path) -> str:
    for name, content in FILES.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    archive.archive_delivery(
        spark, str(tmp_path / "in"), str(tmp_path / "store"), load_id=3
    )
    return str(tmp_path / "store")


def test_archive_round_trips_bytes_and_rejects_duplicate_load(spark, tmp_path, store):
    files_before = snapshot_files(tmp_path)
    with pytest.raises(LoadAlreadyLandedError):
        archive.archive_delivery(spark, str(tmp_path / "in"), store, load_id=3)
    assert snapshot_files(tmp_path) == files_before
    archive.archive_delivery(spark, str(tmp_path / "in" / "same.tsv"), store, load_id=4)

    def compute_file_stats(content: bytes) -> tuple:
        return (
            len(content),
            content.count(b"\r"),
            content.count(b"\n"),
            hashlib.sha256(content).hexdigest(),
            True,
        )

    expected = [
        *((3, name, *compute_file_stats(content)) for name, content in FILES.items()),
        (4, "same.tsv", *compute_file_stats(b"x\n")),
    ]
    assert_rows_equal(archive.verify_archive(spark, store), expected)
    assert archive.restore_delivery(
        spark, store, str(tmp_path / "out"), load_id=3
    ) == len(FILES)
    assert snapshot_files(tmp_path / "out") == {
        str(tmp_path / "out" / name): content for name, content in FILES.items()
    }


def test_verification_reports_modified_and_missing_files(spark, store):
    contents_path = f"{store}/load_id=3/part=contents"
    contents_df = materialize(spark.read.parquet(contents_path), "contents").filter(
        "source_file <> 'empty.tsv'"
    )
    modified_content = F.when(
        F.col("source_file") == "same.tsv", F.lit(b"y\n")
    ).otherwise(F.col("content"))
    contents_df.withColumn("content", modified_content).write.parquet(
        contents_path, mode="overwrite"
    )
    failed_df = archive.verify_archive(spark, store).filter("NOT passed")
    assert_rows_equal(failed_df.select("source_file"), [("empty.tsv",), ("same.tsv",)])
