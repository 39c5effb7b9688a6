"""Streams end equal to the batch jobs, also after a restart from the checkpoint."""

from pyspark.sql import functions as F

from fieldcredit.sources import arrays
from fieldcredit.sources.landed import Landed
from fieldcredit.sources.logs import clean_log
from fieldcredit.streaming import jobs as S


def test_monitor_stream_state_equals_batch(spark, data_dir, tmp_path):
    log = Landed(spark, f"{data_dir}/odd").prediction_log
    src = str(tmp_path / "log")
    log.repartition(3).write.parquet(src)
    ckpt, state = str(tmp_path / "ckpt"), str(tmp_path / "state")
    S.monitor_stream(S.table_stream(spark, src), state, ckpt)
    S.monitor_stream(S.table_stream(spark, src), state, ckpt)
    got = {r["verdict"]: r for r in spark.read.parquet(state).collect()}
    exp = (clean_log(log).where(F.col("verdict").isNotNull()).groupBy("verdict")
           .agg(F.count(F.lit(1)).alias("n"), F.count("confidence_value").alias("c"),
                F.sum("confidence_value").alias("s"), F.max("confidence_value").alias("m")).collect())
    assert set(got) == {r["verdict"] for r in exp}
    for r in exp:
        g = got[r["verdict"]]
        assert (g["predictions"], g["confidence_count"], g["confidence_max"]) == (r["n"], r["c"], r["m"])
        assert abs((g["confidence_sum"] or 0) - (r["s"] or 0)) < 1e-6


def test_image_stream_equals_bronze_after_restart(spark, data_dir, tmp_path):
    files = Landed(spark, f"{data_dir}/odd").landing_files
    src = str(tmp_path / "landing")
    files.repartition(4).write.parquet(src)
    out, skipped, ckpt = str(tmp_path / "images"), str(tmp_path / "skipped"), str(tmp_path / "ckpt")
    S.image_stream(S.table_stream(spark, src), out, skipped, ckpt)
    S.image_stream(S.table_stream(spark, src), out, skipped, ckpt)
    got = spark.read.parquet(out).select("path", "image_id", "data", "shape")
    exp = arrays.image_table(files)
    assert got.count() == exp.count() == got.select("path").distinct().count()
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
