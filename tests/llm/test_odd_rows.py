"""Test the edge-case behaviour shared by all document operators."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from playtide.llm.documents import apply_text_transform
from playtide.llm.line_dedup import remove_duplicate_lines
from playtide.llm.queries import build_packing_manifest
from playtide.llm.suffix_dedup import build_index_in_batches, remove_repeated_substrings
from playtide.sources.storage import create_scratch_folder
from tests.llm.corpus import random_text
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.spark import create_df

RNG = random.Random(0)
COPIED, TWICE, OTHER, LONG = (
    random_text(RNG, n_words, 5) for n_words in (60, 60, 60, 150_000)
)
ROWS = [(None, COPIED), (9, COPIED), (1, TWICE), (1, TWICE), (1, OTHER)]
ROWS += [(2, None), (3, ""), (4, LONG)]
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "facts",
    "measures",
    "place",
    "rank",
    "start",
    "block",
    "others",
    "row",
    "a.b",
]
N_CHARS = len(COPIED)
N_BYTES = len(COPIED.encode())


@pytest.fixture
def odd(spark):
    df = create_df(
        spark,
        "n int, doc_id int, text string",
        [(i, *row) for i, row in enumerate(ROWS)],
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def test_every_row_is_packed(odd, tokenizer_dir):
    first_pieces = (
        build_packing_manifest(odd, tokenizer_dir).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert len({(row.sequence_id, row.offset) for row in first_pieces}) == len(ROWS)
    assert build_packing_manifest(odd.limit(0), tokenizer_dir).collect() == []


def test_text_transform_preserves_other_columns(odd):
    input_df = odd.withColumn("n_removed", lit("mine"))
    result_df = apply_text_transform(
        input_df, lambda df: remove_duplicate_lines(df).filter("n_removed = 0")
    )
    assert result_df.dtypes == input_df.dtypes
    assert_same_rows(result_df, collect_tuples(input_df.filter("n > 0")))
