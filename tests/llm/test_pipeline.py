import corpus_pipeline
from streamlens.session import scratch_path
from tests.llm.rows import ODD_TEXTS, documents, sentence


def test_stages_keep_columns_and_clean_documents(spark):
    good = ["\n".join(sentence(100 * i + j, 15) + "." for j in range(5)) for i in range(30)]
    texts = [*good, good[0], *ODD_TEXTS, None]
    ids = [*range(len(texts) - 1), None]
    folder = scratch_path(spark, "tables")
    docs = documents(spark, texts, doc_id=ids, lang=["en"] * len(texts), source=["a", None, "b"] * 15 + ["a"] * 2)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.schema == docs.schema, name
    assert set(range(30)) <= {r.doc_id for r in kept.collect()} and 30 not in {r.doc_id for r in kept.collect()}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} <= {r.doc_id for r in kept.collect()} and pieces
