"""Near-duplicate document detection using an exact Jaccard similarity join on word shingles.

The join uses prefix filtering: with shingles in one global order, two similar sets must share
a shingle in their prefixes. Documents with the same size and prefix pass and fail the same
filters, so they are joined as one group, and only the surviving group pairs are expanded into
document pairs and verified (Bouros et al. 2012, "Spatio-textual similarity joins").

A cluster of a million near duplicates has too many edges to enumerate, and only a few are
needed to connect it, so the join runs in two passes. The first compares each document only with
the leader of its own group and, for each shingle in its prefix, the leader of the group with
the highest ``commonness``. The second compares all candidate pairs that are still in different
components, which makes the connected components exact.

When the edges themselves are required, no pair of distinct sets is skipped, and the cost grows
with the number of edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from playtide.llm.documents import (
    DOC_TYPE,
    NULL_ID_SENTINEL,
    left_join_with_defaults,
    document_key,
    make_temp_column_name,
)
from playtide.llm.shingles import build_ordered_shingle_sets
from playtide.operators.components import find_connected_components
from playtide.operators.joins import join_lookup
from playtide.sources.storage import Transform, materialize, workspace

# Approximate number of rows from each side per salted key of the prefix join.
_TILE_ROWS = 1024


def _ceil_fraction(size: Column, numerator: int, denominator: int) -> Column:
    """Compute ``ceil(size * numerator / denominator)`` using integer arithmetic."""
    return call_function("div", size * numerator + (denominator - 1), lit(denominator))


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Keep sets with shared shingles, adding ``prefix`` (shared shingles only) and ``group``."""
    n_shared = col("n_shared")
    prefix = F.slice(
        "shared", 1, n_shared - _ceil_fraction(col("size"), percent, 100) + 1
    )
    # Use two hashes to avoid collisions across billions of prefixes.
    group = struct(xxhash64("size", "prefix").alias("a"), xxhash64("prefix").alias("b"))
    sets = sets.withColumn("n_shared", F.size("shared")).filter(n_shared > 0)
    return sets.withColumn("prefix", prefix).withColumn("group", group)


def _build_postings(groups: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode prefixes into one row per shingle. ``rest`` counts the shingles from that one on."""
    exploded = groups.select(
        *extra_cols, "size", "n_shared", posexplode("prefix").alias("place", "shingle")
    )
    n_remaining = col("n_shared") - col("place")
    return exploded.select(
        "shingle", struct(*extra_cols, "size", n_remaining.alias("rest")).alias("one")
    )


def _passes_pair_filters(percent: int) -> Column:
    """Apply the length and positional filters to the ``one`` and ``other`` postings."""
    min_overlap = _ceil_fraction(
        col("one.size") + col("other.size"), percent, 100 + percent
    )
    return least("one.rest", "other.rest") >= min_overlap


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the candidate pairs whose Jaccard similarity is at least ``percent``."""
    sets = sets.select("doc", "size", "shared")
    overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
    return (
        pairs.toDF("doc", "other")
        .join(sets, "doc")
        .join(sets.toDF("other", "other_size", "other_shared"), "other")
        .filter(
            overlap
            >= _ceil_fraction(col("size") + col("other_size"), percent, 100 + percent)
        )
        .select("doc", "other")
    )


def _generate_pivot_pairs(
    members: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Pair each member with its group leader and with the pivot of each prefix shingle.

    A shingle's pivot is the leader with the highest ``commonness`` in its postings.
    """
    postings = _build_postings(groups, "commonness", "leader", "group")
    pivots = postings.groupBy("shingle").agg(F.max("one").alias("other"))
    return (
        join_lookup(postings, pivots, ["shingle"])
        .filter(_passes_pair_filters(percent))
        .select("one.group", "other.leader")
        .union(groups.select("group", "leader"))
        .distinct()
        .join(members, "group")
        .filter(col("doc") != col("leader"))
        .select("doc", "leader")
    )


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], stage: Transform
) -> DataFrame:
    """Inner join with two-sided salting, splitting keys that are hot on both sides into tiles."""

    def count_tiles(df, axis):
        return df.groupBy(*keys).agg(ceil(count("*") / _TILE_ROWS).alias(f"n_{axis}s"))

    def assign_tiles(df, salt_axis, replica_axis):
        return df.join(tile_counts, keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), f"n_{salt_axis}s").alias(salt_axis),
            explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )

    tile_counts = stage(
        count_tiles(left, "row").join(count_tiles(right, "column"), keys)
    )
    return assign_tiles(left, "row", "column").join(
        assign_tiles(right, "column", "row"), [*keys, "row", "column"]
    )


def _generate_cross_component_pairs(
    members: DataFrame, groups: DataFrame, percent: int, stage: Transform
) -> DataFrame:
    """Return all pairs of ``members`` in different components whose groups pass the filters."""
    subgroups = members.select("group", "component").distinct().join(groups, "group")
    postings = _build_postings(subgroups, "group", "component")
    multi_component_shingles = (
        postings.groupBy("shingle", col("one.component").alias("component"))
        .count()
        .groupBy("shingle")
        .agg(F.max(struct("count", "component")).alias("major"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    is_major = col("one.component") == col("major.component")
    postings = stage(
        join_lookup(postings, multi_component_shingles, ["shingle"]).select(
            "shingle", "one", is_major.alias("major")
        )
    )
    # The smaller set of a pair can use a shorter prefix because the other set is at least as large.
    smaller = postings.filter(
        col("one.rest") >= _ceil_fraction(col("one.size"), 2 * percent, 100 + percent)
    )
    # For each shingle, skip the self-join of the component with the most groups.
    join_flags = when(col("major"), lit([False])).otherwise(lit([False, True]))
    larger = postings.withColumnRenamed("one", "other").withColumn(
        "major", explode(join_flags)
    )
    left_sort_key, right_sort_key = (
        struct(f"{side}.size", f"{side}.component") for side in ("one", "other")
    )
    subgroup_pairs = (
        _tiled_join(smaller, larger, ["shingle", "major"], stage)
        .filter(
            (left_sort_key < right_sort_key)
            & (col("one.component") != col("other.component"))
        )
        .filter(_passes_pair_filters(percent))
        .select("one.group", "one.component", "other.group", "other.component")
        .toDF("group", "component", "other_group", "other_component")
        .distinct()
    )
    other_members = members.select("doc", "group", "component").toDF(
        "other", *subgroup_pairs.columns[2:]
    )
    return (
        subgroup_pairs.join(members, ["group", "component"])
        .join(other_members, ["other_group", "other_component"])
        .select("doc", "other")
    )


def _build_members_and_groups(
    sets: DataFrame, stage: Transform
) -> tuple[DataFrame, DataFrame]:
    """Return members (one row per distinct set) and groups (with each ``leader``'s prefix)."""
    # Identical sets need no comparison, so deduplicate them and keep the earliest document.
    members = stage(sets.groupBy("group", "digest").agg(F.min("doc").alias("doc")))
    leaders = members.groupBy("group").agg(F.min("doc").alias("doc")).select("doc")
    groups = stage(
        sets.select("group", "doc", "size", "n_shared", "commonness", "prefix")
        .join(leaders, "doc", "left_semi")
        .withColumnRenamed("doc", "leader")
    )
    return members, groups


def _find_similar_pairs(sets: DataFrame, percent: int, stage: Transform) -> DataFrame:
    """Return one ``(doc, other)`` per similar pair of distinct sets, by their earliest documents."""
    members, groups = _build_members_and_groups(_with_prefixes(sets, percent), stage)
    singletons = members.withColumn("component", col("doc"))
    return _verified(
        _generate_cross_component_pairs(singletons, groups, percent, stage),
        sets,
        percent,
    )


def _find_components(sets: DataFrame, percent: int, stage: Transform) -> DataFrame:
    """Return ``(digest, component)`` for each set with shared shingles.

    A component is identified by its earliest document.
    """
    sets = _with_prefixes(sets, percent)
    members, groups = _build_members_and_groups(sets, stage)

    def label_members(labels: DataFrame) -> DataFrame:
        joined = members.join(labels.toDF("doc", "component"), "doc", "left")
        return joined.withColumn("component", coalesce("component", "doc"))

    labels = find_connected_components(
        _verified(_generate_pivot_pairs(members, groups, percent), sets, percent)
    )
    candidate_pairs = _generate_cross_component_pairs(
        stage(label_members(labels)), groups, percent, stage
    )
    cross_edges = stage(_verified(candidate_pairs, sets, percent))
    if not cross_edges.isEmpty():
        labels = find_connected_components(labels.union(cross_edges))
    return label_members(labels).select("digest", "component")


def _build_shingle_sets(documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    if n_words < 1 or not 0 < percent <= 100:
        raise ValueError("need n_words >= 1 and 0 < percent <= 100")
    return build_ordered_shingle_sets(documents, n_words, percent)


def _assign_components(documents: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Return one row per ``doc``, with null component columns if it cannot match any other."""
    with workspace(documents.sparkSession) as stage:
        sets = stage(_build_shingle_sets(documents, n_words, percent))
        return materialize(
            sets.join(_find_components(sets, percent, stage), "digest", "left").select(
                "doc",
                col("size").alias("n_shingles"),
                nullif("component.id", lit(NULL_ID_SENTINEL)).alias("component_id"),
                (col("component") != col("doc")).alias("is_duplicate"),
            )
        )


def group_near_duplicates(
    documents: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Cluster near duplicates, adding ``n_shingles``, ``component_id`` and ``is_duplicate``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its
    distinct runs of ``n_words`` words, or all its words as one shingle if it has fewer. Two
    documents are similar if the intersection of their sets is at least ``percent`` of the union.
    ``component_id`` is the smallest id in the connected component, and ``is_duplicate`` is true
    for every document in a component except the earliest.

    A text without words has an empty set and matches nothing. A component containing only null
    ids has a null id. See ``playtide.llm`` for other edge cases in the input rows.
    """
    defaults = {
        "n_shingles": lit(0),
        "component_id": col("doc_id"),
        "is_duplicate": lit(False),
    }
    return left_join_with_defaults(
        documents, _assign_components(documents, n_words, percent), defaults
    )


def list_similar_pairs(
    documents: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``(doc_id, other_id)`` for each similar pair of distinct sets, earlier document first.

    Similarity is defined as in ``group_near_duplicates``. Documents with identical sets match
    each other and the same other documents, so they are represented by the earliest one.
    """
    endpoints = {"doc_id": least("doc", "other"), "other_id": greatest("doc", "other")}
    id_cols = [
        nullif(doc["id"], lit(NULL_ID_SENTINEL)).alias(name)
        for name, doc in endpoints.items()
    ]
    with workspace(documents.sparkSession) as stage:
        sets = stage(_build_shingle_sets(documents, n_words, percent))
        return materialize(_find_similar_pairs(sets, percent, stage).select(id_cols))


def count_near_duplicates(
    documents: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_links``, the number of other similar documents, including those with identical sets.

    Similarity and edge cases are handled as in ``group_near_duplicates``.
    """
    with workspace(documents.sparkSession) as stage:
        sets = stage(_build_shingle_sets(documents, n_words, percent))
        docs = sets.filter(F.size("shared") > 0).select("doc", "digest")
        digest_counts = stage(
            docs.groupBy("digest").agg(F.min("doc").alias("one"), count("*").alias("n"))
        )
        edges = stage(_find_similar_pairs(sets, percent, stage)).toDF("one", "other")
        totals = (
            edges.union(edges.select("other", "one"))
            .join(digest_counts.select(col("one").alias("other"), "n"), "other")
            .select("one", "n")
            .union(digest_counts.select("one", col("n") - 1))
            .groupBy("one")
            .agg(F.sum("n").alias("n_links"))
            .join(digest_counts.select("one", "digest"), "one")
        )
        counts = materialize(
            join_lookup(docs, totals, ["digest"]).select("doc", "n_links")
        )
    return left_join_with_defaults(documents, counts, {"n_links": lit(0)})


def drop_near_duplicates(
    documents: DataFrame, n_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one row for the earliest document of each component, leaving the columns unchanged."""
    duplicates = _assign_components(documents, n_words, percent).filter("is_duplicate")
    key = make_temp_column_name(documents, "key")
    return (
        documents.withColumn(key, document_key().cast(DOC_TYPE))
        .dropDuplicates([key])
        .join(duplicates.select(col("doc").alias(key)), key, "left_anti")
        .drop(key)
    )
