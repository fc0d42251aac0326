"""Identity resolution for app IDs linked by renames and shared names.

Cleaning groups rows by name while the views join on ID, so histories within an identity
group get mixed. The groups are the connected components of the graph that links IDs
sharing a name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from playtide.operators.components import find_connected_components
from playtide.operators.joins import join_lookup, union_all
from playtide.operators.loading import distinct_games
from playtide.sources.storage import materialize


def game_identity_groups(*dfs: DataFrame) -> DataFrame:
    """Return each app ID in ``dfs`` with its group's minimum ID, ID count and name count."""
    games_df = materialize(
        distinct_games(union_all(*(df.select("appid", "game_name") for df in dfs)))
    )
    # Link each ID only to the minimum ID with the same name, so the edge count stays linear.
    min_ids_df = (
        games_df.filter(col("game_name").isNotNull())
        .groupBy("game_name")
        .agg(F.min("appid").alias("lower"))
    )
    edges_df = join_lookup(games_df, min_ids_df, ["game_name"]).filter(
        col("appid") != col("lower")
    )
    components_df = find_connected_components(edges_df.select("appid", "lower")).toDF(
        "appid", "group_id"
    )

    # Attribute each name to its minimum ID so that it is counted once per group.
    members_df = (
        union_all(
            games_df.select("appid"),
            min_ids_df.select(col("lower").alias("appid"), "game_name"),
            components_df,
        )
        .groupBy("appid")
        .agg(
            coalesce(F.min("group_id"), col("appid")).alias("group_id"),
            count("game_name").alias("n_names"),
        )
    )
    group_sizes_df = members_df.groupBy("group_id").agg(
        count("*").alias("n_appids"), F.sum("n_names").alias("n_names")
    )
    return join_lookup(members_df.drop("n_names"), group_sizes_df, ["group_id"]).select(
        "appid", "group_id", "n_appids", "n_names"
    )
