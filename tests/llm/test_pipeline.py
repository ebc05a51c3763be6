import hashlib
from pathlib import Path

import pytest
from helpers_llm import documents, stock_of_texts
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture()
def data_dir(spark, scratch_dir):
    texts = stock_of_texts(8, 60)
    long = " ".join(texts[:6])
    texts += [None, "", "123 !!!", texts[0], texts[1].replace(" ", "\n"), long, long + " end"]
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    docs = documents(spark, texts, lang=["xx" if i % 2 else None for i in range(len(texts))], source=sources, n_chars=[len(t or "") for t in texts])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def test_stages_drop_what_they_reject_and_keep_the_rest(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    left = []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, docs, data_dir)
        assert out.columns == docs.columns, name
        out.write.parquet(f"{data_dir}/stage-{i}")
        docs = spark.read.parquet(f"{data_dir}/stage-{i}")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert left[0] == set(range(67)) - {60, 61, 62}
    assert len(left[0] - left[1]) == 2 and {63, 0} & (left[0] - left[1]) and {64, 1} & (left[0] - left[1])
    assert left[1] - left[2] == {66}
    assert left[3] <= left[2]
    texts = [r.text for r in docs.collect()]
    digests = [r.decoded_sha256 for r in corpus_pipeline.encode_texts(spark, docs, data_dir).collect()]
    assert sorted(digests) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)


def test_unlabelled_documents_with_letters_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_languages(spark, docs, data_dir)
    assert {r.doc_id for r in left.collect()} == set(range(67)) - {60, 61, 62}


def test_run_gives_token_ids(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert rows and all(len(r.ids) == 4 * r.n_tokens for r in rows)
    assert Path(data_dir, "documents.parquet").exists()


def test_a_task_has_one_python_worker_with_a_tokenizer(spark, data_dir):
    encoded = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir)
    assert encoded._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1
