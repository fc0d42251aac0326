"""Test the pipeline stages in order on a synthetic corpus with a case for each stage."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from playtide.llm.queries import scan
from playtide.sources.storage import materialize
from tests.llm.corpus import random_text
from tests.support.spark import create_df

RNG = random.Random(5)
CLEAN, FOOTER, ITEM, OWN = (
    random_text(RNG, n_words, 5) for n_words in (80, 12, 15, 60)
)
TEXTS = {
    1: f"{CLEAN}\n{FOOTER}",
    2: "spam and eggs " * 30,
    3: None,
    4: "",
    5: f"{CLEAN}\n{FOOTER}",
    6: f"{FOOTER} 2025\n{OWN}",
    7: f"{CLEAN} {FOOTER}",
    8: f"{random_text(RNG, 60, 5)} {ITEM.title()}",
    None: random_text(RNG, 20_000, 5),
}


def write_corpus(spark, corpus_dir, rows):
    documents_df = create_df(spark, "doc_id long, text string", rows).withColumns(
        {"n_chars": length("text").cast("long"), "kept": lit(None).cast("int")}
    )
    documents_df.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", [(0, ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, tokenizer_dir):
    corpus_dir = write_corpus(spark, tmp_path, [*TEXTS.items(), (6, TEXTS[6])])
    documents_df = scan(spark, corpus_dir, "documents")
    input_dtypes = documents_df.dtypes
    ids_by_stage = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, run_stage in filter_stages:
        documents_df = materialize(run_stage(spark, documents_df, corpus_dir))
        assert documents_df.dtypes == input_dtypes
        ids_by_stage.append(
            [row.doc_id for row in documents_df.orderBy("doc_id").collect()]
        )

    assert ids_by_stage == [
        [None, 1, 5, 6, 6, 7, 8],
        [None, 1, 6, 6, 7, 8],
        [None, 1, 6, 8],
        [None, 1, 6],
    ]
    docs_by_id = {row.doc_id: (row.text, row.n_chars) for row in documents_df.collect()}
    assert docs_by_id[1] == (TEXTS[1], len(TEXTS[1])) and docs_by_id[6] == (
        OWN,
        len(OWN),
    )
    assert {row.doc_id for row in pack(spark, documents_df, corpus_dir).collect()} == {
        None,
        1,
        6,
    }


def test_exact_duplicate_is_dropped_including_short_lines(spark, tmp_path):
    text = f"Contents\n{CLEAN}\n\nThe end"
    corpus_dir = write_corpus(spark, tmp_path, [(1, text), (2, text)])
    result_df = corpus_pipeline.drop_duplicate_lines(
        spark, scan(spark, corpus_dir, "documents"), corpus_dir
    )
    assert [(row.doc_id, row.text) for row in result_df.collect()] == [(1, text)]


@pytest.mark.parametrize("ids", [[], [1, 2, 5]])
def test_pipeline_end_to_end(spark, tmp_path, tokenizer_dir, ids):
    corpus_dir = write_corpus(
        spark, tmp_path, [(doc_id, TEXTS[doc_id]) for doc_id in ids]
    )
    assert [
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    ] == ids[:1]
