"""Jobs that run again and again on the same tables: repeats, late rows and
restarts leave what one full run would."""

from __future__ import annotations

from datetime import datetime
from domusflow.sources.tables import RAW_LISTINGS_SCHEMA, sql_over_frame
from domusflow.streaming.staging_stream import start_dedupe_staging


def rows(frame, *without):
    return sorted((tuple(r) for r in frame.drop("run", *without).collect()), key=str)


def test_dedupe_remembers_urls_over_runs_restarts_and_new_checkpoints(spark, tmp_path):
    # Rows made up for the test; a later file brings smaller ids of known URLs.
    rules = spark.createDataFrame([(1, "Parc", "Premium", "parc")], "priority int, zone string, tier string, keyword string")
    lands = [[(10, "u1"), (11, "u2"), (12, "u1"), (13, None)], [(1, "u1"), (14, "u3"), (15, None)], [(2, "u3"), (16, "u4")]]

    def land(name, part):
        made = [(i, "t", "50000 €", "40 m² | Parc, Zarvena", url, datetime(2026, 3, 1)) for i, url in part]
        spark.createDataFrame(made, RAW_LISTINGS_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")

    def run(checkpoint):
        start_dedupe_staging(spark, f"{tmp_path}/in/*.parquet", rules, f"{tmp_path}/out", f"{tmp_path}/{checkpoint}", available_now=True).awaitTermination()
        return [r["id"] for r in spark.read.parquet(f"{tmp_path}/out").orderBy("id").collect()]

    land("a", lands[0])
    assert run("first") == run("first") == [10, 11, 13]
    land("b", lands[1])
    assert run("first") == [10, 11, 13, 14, 15]
    land("c", lands[2])
    assert run("first") == [10, 11, 13, 14, 15, 16]
    # A stream that starts over reads all again, and writes no URL twice.
    again = run("second")
    assert [i for i in again if i not in (13, 15)] == [10, 11, 14, 16]


def test_sql_over_a_frame_leaves_no_view(spark):
    views = len(spark.catalog.listTables())
    frame = spark.createDataFrame([(1,), (5,)], "x int")
    assert sql_over_frame(frame, "SELECT sum(x) AS s FROM {t} WHERE x > 1", "t").first()["s"] == 5
    assert len(spark.catalog.listTables()) == views
