import corpus_pipeline


def tables(spark, folder, docs, labels):
    docs.select("doc_id", "text").write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "a passage of the benchmark that no document holds in any order at all")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_on_odd_rows_and_without_any(spark, scratch, docs, no_docs):
    # Labels made up for the test: every fourth document is bad, every fifth toxic.
    labels = spark.createDataFrame([(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(1, 12)], "doc_id long, quality int, toxic int")
    tables(spark, f"{scratch}/odd", docs, labels)
    found = corpus_pipeline.run(spark, f"{scratch}/odd").collect()
    assert {r.doc_id for r in found} <= {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, None}
    assert len({1, 2} & {r.doc_id for r in found}) <= 1  # copies but for upper case
    tables(spark, f"{scratch}/none", no_docs, labels.where("false"))
    result = corpus_pipeline.run(spark, f"{scratch}/none")
    assert result.count() == 0 and result.columns == ["doc_id", "ids", "decoded"]
