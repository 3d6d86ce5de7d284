"""Tests that published tables survive failed overwrites and key lookups avoid full scans."""

import pytest
from pyspark.errors import SparkRuntimeException

from tacitrec.sources.tables import is_published, publish, filter_by_keys
from tests.support import collect_sorted_rows, count_scanned_rows


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))

    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        failing_df = spark.range(9).selectExpr(
            "if(id < 8, id, raise_error('made-up failure')) AS id"
        )
        publish(failing_df, str(tmp_path))

    assert is_published(spark, str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0,), (1,), (2,)]


def test_publish_can_overwrite_its_source_table(spark, tmp_path):
    published_df = publish(spark.range(3), str(tmp_path))
    assert collect_sorted_rows(
        publish(published_df.filter("id > 0"), str(tmp_path))
    ) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("keys", "share_read"), [(0, 0), (1, 0.01), (25, 0.15), (2000, 1.02)]
)
def test_key_lookup_scans_only_matching_pages(spark, tmp_path, keys, share_read):
    source_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id % 50000 AS key", "id"
    )
    published_df = publish(source_df, str(tmp_path), lookup_key="key")
    keys_df = spark.range(keys).selectExpr("id * 1999 % 50000 AS key")

    matched_df = filter_by_keys(published_df, keys_df, "key")

    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        source_df.join(keys_df, "key")
    )
    assert count_scanned_rows(spark, matched_df.collect) <= share_read * 200_000
