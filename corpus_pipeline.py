"""Pipeline that turns raw documents into a manifest of packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory.
All but the last preserve the columns of ``documents``, whatever their names. The first stage
drops null and empty texts; see ``playtide.llm`` for how other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from playtide.llm.decontamination import find_contamination
from playtide.llm.documents import apply_text_transform
from playtide.llm.jaccard import drop_near_duplicates
from playtide.llm.line_dedup import remove_duplicate_lines
from playtide.llm.quality import assess_quality
from playtide.llm.queries import build_packing_manifest, scan
from playtide.sources.storage import materialize, workspace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive."""
    return apply_text_transform(
        docs, lambda texts: assess_quality(texts).filter("kept")
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result."""
    has_content = (col("n_removed") == 0) | col("text").rlike(r"\S")
    deduped_df = apply_text_transform(
        docs, lambda texts: remove_duplicate_lines(texts).filter(has_content)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    benchmark_df = scan(spark, sf_dir, "benchmark")
    return apply_text_transform(
        docs,
        lambda texts: find_contamination(texts, benchmark_df).filter(
            "NOT contaminated"
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_duplicate_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet."""
    docs = scan(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage_fn in filter_stages:
            docs = checkpoint(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
