"""Helpers for keying documents, finding duplicate content and joining results back to documents.

Operators work on narrow rows that carry the document key, ``doc``, instead of the full text.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtide.operators.joins import join_lookup

DOC_TYPE = "struct<id: long, fingerprint: long>"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Replaces null ids. It is the largest long, so null ids sort last.
NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> Column:
    """Return a non-null key that identifies a document and sorts earlier documents first."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("fingerprint"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``(doc, text)`` for each row."""
    return documents.select(document_key().alias("doc"), text_or_empty().alias("text"))


def make_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def left_join_with_defaults(
    df: DataFrame,
    lookup_df: DataFrame,
    defaults: Mapping[str, Column],
    key: Column | None = None,
) -> DataFrame:
    """Left join the ``lookup_df`` columns named in ``defaults``, filling nulls with the defaults.

    The first column of ``lookup_df`` is the join key and must be unique. It is matched against
    ``key``, which defaults to the document key.
    """
    key_name = make_temp_column_name(df, "key")
    struct_name = make_temp_column_name(df, "facts")
    lookup_row = col(struct_name)
    join_condition = col(key_name) == lookup_row[lookup_df.columns[0]]
    # Compute the key as its own column so the text is not shuffled unless it is read downstream.
    return (
        df.withColumn(key_name, document_key() if key is None else key)
        .join(lookup_df.select(struct("*").alias(struct_name)), join_condition, "left")
        .withColumns(
            {
                name: coalesce(lookup_row[name], default)
                for name, default in defaults.items()
            }
        )
        .drop(key_name, struct_name)
    )


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs more than once. A plain count is the cheapest check."""
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1).select(key)
    return join_lookup(df, duplicate_keys, [key], "left_semi")


def find_later_occurrences(df: DataFrame, key: str) -> DataFrame:
    """Return ``(place, first)`` for the rows whose ``key`` also occurs at a smaller ``place``.

    Partial aggregation reduces a hot key before the shuffle, and the join can split skewed keys.
    """
    first_occurrences = df.groupBy(key).agg(F.min("place").alias("first"))
    return (
        join_lookup(df, first_occurrences, [key])
        .select("place", "first")
        .filter("place != first")
    )


def _merge(spans: Iterable[dict]) -> Iterator[dict]:
    current, *remaining = spans
    for span in remaining:
        if span["start"] > current["end"]:
            yield current
            current = span
        else:
            current["end"] = max(current["end"], span["end"])
    yield current


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc, start, end)`` rows into ``(doc, removed_spans)``."""

    @arrow_udf(SPANS_TYPE)
    def merge_udf(span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [list(_merge(doc_spans)) for doc_spans in span_lists.to_pylist()],
            span_lists.type,
        )

    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return (
        spans.groupBy("doc")
        .agg(sorted_spans)
        .select("doc", merge_udf("spans").alias("removed_spans"))
    )


def with_removed_spans(documents: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Add ``removed_spans`` and their total length, ``n_removed``, to ``documents``."""
    total_length = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    empty_spans = array().cast(SPANS_TYPE)
    return left_join_with_defaults(
        documents, merged_spans, {"removed_spans": empty_spans}
    ).withColumn("n_removed", total_length)


def _remove_spans(content: str | bytes, spans: list[dict]) -> str | bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(content)]
    return content[:0].join(content[start:end] for start, end in zip(starts, ends))


def strip_removed_spans(content: Column, data_type: str = "string") -> Column:
    """Strip ``removed_spans`` from ``content``. Offsets are code points for strings, else bytes."""

    @arrow_udf(data_type)
    def strip_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(contents, span_lists.to_pylist())
        stripped = (
            _remove_spans(value.as_py(), spans) if spans else None
            for value, spans in pairs
        )
        return pa.array(stripped, contents.type, size=len(contents))

    # Avoid serializing unchanged texts to Python. The UDF is marked nondeterministic so that a
    # downstream filter does not evaluate it a second time.
    content_to_strip = when(size("removed_spans") > 0, content)
    return coalesce(
        strip_udf.asNondeterministic()(content_to_strip, "removed_spans"), content
    )


def apply_text_transform(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to filter rows or rewrite text, keeping the columns of ``documents``.

    The other columns are packed into one struct, so the transform's output cannot overwrite them.
    """
    packed_columns = struct("*").withField("text", lit("")).alias("others")
    transformed = transform(documents.select("doc_id", "text", packed_columns))
    row = col("others").withField("text", col("text"))
    return transformed.select(row.alias("row")).select("row.*")
