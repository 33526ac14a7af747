"""Published versions: each publish is a new folder; readers open the newest complete one."""

from __future__ import annotations

from lapak.session import latest_version, new_version_dir, publish


def test_latest_version_is_the_newest_publish(spark):
    assert latest_version(spark, "probe_table_none") is None
    publish(spark.createDataFrame([(1,)], "v int"), "probe_table")
    publish(spark.createDataFrame([(2,), (3,)], "v int"), "probe_table")
    newest = latest_version(spark, "probe_table")
    assert sorted(r["v"] for r in newest.collect()) == [2, 3]


def test_unfinished_versions_are_passed_over(spark):
    publish(spark.createDataFrame([(1,)], "v int"), "probe_unfinished")
    unfinished = new_version_dir(spark, "probe_unfinished")
    spark.createDataFrame([(2,)], "v int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert [r["v"] for r in latest_version(spark, "probe_unfinished").collect()] == [1]
