"""The corpus pipeline over real-sized texts, with rows that every stage has to bear."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_all_stages_bear_odd_rows_and_extra_columns(spark, data_dir, tmp_path):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = given.limit(3).union(given.limit(2).withColumn("text", F.lit(None).cast("string"))).union(
        given.limit(2).withColumn("text", F.lit(""))).union(given.limit(2).withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit(None).cast("string")}))
    documents = given.union(odd).withColumns({x: F.lit(1) for x in ("first", "p", "mean", "score", "leaks", "number")})
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == documents.columns, name
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    kept = docs.count()
    assert 0 < kept and docs.where("text is null or text = ''").isEmpty()
    last = corpus_pipeline.run(spark, str(tmp_path))
    assert last.count() == kept and last.where("n_tokens < 2").isEmpty()
