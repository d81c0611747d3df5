"""Small helpers: encodings, labels, clamping, missing-value flags."""

from __future__ import annotations

import math
from pyspark.sql import functions as F

from rentscope.functions import geo, text
from rentscope.operators import reshape
from rentscope.plans import explorer


def test_older_geo_encoding_keeps_first_values(spark):
    df = spark.createDataFrame([(40.7, -74.0)], "lat double, lon double")
    full = df.select(geo.geo_encoding(F.col("lat"), F.col("lon"), dims=32)).first()[0]
    kept = df.select(geo.geo_encoding(F.col("lat"), F.col("lon"), dims=32, keep=16)).first()[0]
    assert len(full) == 64 and len(kept) == 32
    assert kept[:16] == full[:16] and kept[16:] == full[32:48]


def test_period_and_month_encodings(spark):
    df = spark.createDataFrame([(90.0, 180.0, 3)], "lat double, lon double, m int")
    p = df.select(geo.period_encoding(F.col("lat"), F.col("lon"))).first()[0]
    assert math.isclose(p[1], -1.0) and math.isclose(p[3], -1.0)
    m = df.select(geo.month_cycle(F.col("m"))).first()[0]
    assert math.isclose(m[0], 1.0) and abs(m[1]) < 1e-12


def test_labels(spark):
    df = spark.createDataFrame([("['location']",), ("['None (Baseline)']",), ("peak_price_quality",)], "s string")
    got = df.select(text.ablation_axis(F.col("s")), text.expert_label(F.col("s"))).collect()
    assert [r[0] for r in got] == ["location", "", ""]
    assert got[2][1] == "Expert: quality"


def test_clamp_and_fill(spark):
    bounds = spark.createDataFrame([(50.0, 300.0)], "lo double, hi double")
    got = explorer.clamp_range((10.0, 500.0), bounds, "lo", "hi").first()
    assert (got["from"], got["to"]) == (50.0, 300.0)
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (1.0,)], "bedrooms double")
    filled = reshape.fill_missing_with_flags(df, ["bedrooms"]).orderBy("bedrooms_na").collect()
    assert [r.bedrooms for r in filled][-1] == 1.0 and filled[-1].bedrooms_na
    first = reshape.first_rows(df.na.drop(), 2, ["bedrooms"]).collect()
    assert [r.bedrooms for r in first] == [1.0, 1.0]


def test_shuffle_partition_sizing(spark, sf001):
    from rentscope.session import shuffle_partitions_for, table_bytes

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024 ** 4) == 100_000
    assert shuffle_partitions_for(10 * 128 * 1024 ** 2) == 10
    assert table_bytes(spark, f"{sf001}/listing_snapshots.parquet") > 0


def test_checkpoint_folder_comes_from_the_session(spark):
    from rentscope.session import checkpoint_dir

    folder = checkpoint_dir(spark)
    assert folder and spark.sparkContext.getCheckpointDir()


def test_upsert_log_versions_and_compaction(spark, tmp_path):
    from rentscope.streaming import upsert_log

    path, out = str(tmp_path / "log"), str(tmp_path / "compact")
    v0 = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    upsert_log.write_version(v0, path, 0)
    v1 = spark.createDataFrame([(2, "b2", False), (1, None, True)], "k long, v string, gone boolean")
    upsert_log.write_version(v1, path, 1, deleted="gone")
    upsert_log.write_version(v1, path, 1, deleted="gone")  # a retried version replaces itself
    now = sorted(tuple(r) for r in upsert_log.current(spark, path, ["k"]).collect())
    assert now == [(2, "b2")]
    before = sorted(tuple(r) for r in upsert_log.current(spark, path, ["k"], before=1).collect())
    assert before == [(1, "a"), (2, "b")]
    upsert_log.compact(spark, path, ["k"], out)
    assert sorted(tuple(r) for r in upsert_log.current(spark, out, ["k"]).collect()) == now
