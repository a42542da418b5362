"""Tests that tasks opening files through Arrow resolve paths the same way as Spark."""

import pytest

from quadrel.sources.keyed_files import to_arrow_uri, scan_keyed_files


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_spaces_and_percent_signs_in_paths_are_treated_literally(
    spark, tmp_path, scheme
):
    folder = f"{scheme}{tmp_path}/día 1/at=03%3A04"
    spark.range(1, numPartitions=1).selectExpr("'hello'").write.text(folder)
    assert [
        bytes(row.content) for row in scan_keyed_files(spark, folder, "txt").collect()
    ] == [b"hello\n"]


def test_to_arrow_uri_preserves_host_and_uses_arrow_compatible_scheme():
    # The bucket and host names are placeholders.
    assert to_arrow_uri("s3a://bucket/a b") == "s3://bucket/a%20b"
    assert to_arrow_uri("hdfs://namenode:8020/shared") == "hdfs://namenode:8020/shared"
