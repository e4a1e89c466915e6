"""End-to-end tests for the corpus pipeline. The email address here is synthetic."""

import corpus_pipeline
from platerank.llm.bpe import decode_documents
from platerank.llm.tables import materialize
from tests.llm.corpus import assert_rows_equal, edge_case_rows, documents, random_text
from tests.support import make_df

QUESTION = random_text("question", 15)


def corpus(spark, data_dir, rows):
    documents(spark, rows).selectExpr("*", "0L AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = make_df(
        spark, {"item_id": "bigint", "text": "string"}, [(1, QUESTION), (None, None)]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, vocabulary, tmp_path):
    clean_rows = [(i, random_text(i, 100)) for i in range(20)]
    rows = [
        *clean_rows,
        (20, random_text(20, 100).upper()),
        (21, clean_rows[0][1]),
        (22, f"{clean_rows[1][1]} and so on"),
        (23, f"{random_text(23, 50)} {QUESTION}"),
        (24, f"{random_text(24, 50)} ann@example.org"),
    ]
    encoded_df = corpus_pipeline.run(spark, corpus(spark, tmp_path, rows))
    expected = [*clean_rows, (24, f"{random_text(24, 50)} [email]")]
    assert_rows_equal(decode_documents(encoded_df, vocabulary).drop("ids"), expected)


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    data_dir = corpus(
        spark, tmp_path, edge_case_rows(f"{random_text(1, 30)} ann@example.org")
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = [
        materialize(stage(spark, docs_df, data_dir))
        for _, stage in corpus_pipeline.STAGES
    ]
    assert [result.count() for result in results] == [5, 4, 9, 9, 9]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert results[3].filter("n_chars <> length(text) OR contains(text, '@')").isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [])).isEmpty()
