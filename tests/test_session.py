"""Session helpers: UTC, bounded listing, and the shared working root."""

from __future__ import annotations

from encore import session


def test_bound_listing_keeps_a_user_value(spark):
    key = session.LISTING_PARALLELISM
    before = spark.conf.get(key, session.LISTING_PARALLELISM_DEFAULT)
    try:
        spark.conf.set(key, "3")
        session.bound_listing(spark)
        assert spark.conf.get(key) == "3"
        spark.conf.set(key, session.LISTING_PARALLELISM_DEFAULT)
        session.bound_listing(spark)
        assert spark.conf.get(key) == str(spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set(key, before)


def test_work_dirs_are_new_folders_under_the_shared_root(spark):
    root = session.shared_root(spark)
    first, second = session.new_work_dir(spark, "load"), session.new_work_dir(spark, "load")
    assert first.startswith(f"{root}/load-") and second.startswith(f"{root}/load-")
    assert first != second


def test_use_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    session.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
