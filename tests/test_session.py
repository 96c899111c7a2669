"""Session helpers: the shared folder and shuffle sizing."""

from stockyard.session import MAX_SHUFFLE_PARTITIONS, folder_bytes, scale_settings, shared_root


def test_shared_root_is_stable(spark):
    assert shared_root(spark) == shared_root(spark)


def test_scale_settings():
    small = scale_settings(10, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_settings(100 * 1024**4, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS
    assert big["spark.sql.adaptive.enabled"] == "true"


def test_folder_bytes(spark, sf001):
    assert folder_bytes(spark, sf001) > 0
