import corpus_pipeline
from tests.llm.conftest import PASSAGE


def tables(spark, folder, docs, grades):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(grades, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("leaked", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_on_odd_documents(spark, odd_docs, tokenizers, tmp_path):
    folder = tables(spark, tmp_path, odd_docs.withColumnsRenamed({"words": "hit_id", "kept": "kept_id"}), [(None, None, None)])
    got = corpus_pipeline.run(spark, folder).collect()
    texts = {(r.doc_id, r.text or "") for r in odd_docs.collect()}
    # 4 and 11 are copies of each other, 6 and 7 hold the benchmark passage, and 1, 2 and 3 have no words.
    ids = [r.doc_id for r in got]
    assert not {6, 7} & set(ids) and len({1, 2, 3} & set(ids)) <= 1 and {8, 9, 10} <= set(ids)
    assert len({r.decoded_sha256 for r in got}) == len(got) < len(texts)
    assert all(r.n_tokens == len(r.token_ids) for r in got)


def test_pipeline_without_documents(spark, no_docs, tokenizers, tmp_path):
    got = corpus_pipeline.run(spark, tables(spark, tmp_path, no_docs, [(1, 1, 0)]))
    assert got.columns == ["doc_id", "n_tokens", "token_ids", "decoded_sha256"] and got.count() == 0


def test_every_stage_but_the_last_keeps_the_columns(spark, odd_docs, tokenizers, tmp_path):
    folder = tables(spark, tmp_path, odd_docs, [(4, 1, 0), (8, 0, 0)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, folder).columns == odd_docs.columns
