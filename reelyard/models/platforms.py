"""Recommend additional platforms for a title."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.models.evaluation import EvaluationResult, evaluate, hash_bucket
from reelyard.operators.joins import skew_aware_join
from reelyard.reports.platforms import carried_titles
from reelyard.sources.scratch import materialize

NUM_SUGGESTIONS = 3
# Pseudo-count added to each genre, following the catalog-wide platform distribution, to smooth rare genres.
_PRIOR_OFFERS = 50


def suggest_platforms(platforms: DataFrame, titles: DataFrame) -> EvaluationResult:
    """For each carried title, suggest the top platforms for its primary genre that do not carry it yet.

    Uses leave-one-out evaluation: titles on multiple platforms have one held out from training. The score is the
    hit rate on the held-out platforms, and the baseline suggests the largest platforms overall.
    """
    split_df = materialize(_leave_one_out(carried_titles(platforms, titles)))
    genre_rankings, global_ranking = _learn_rankings(split_df)

    def top_unseen_platforms(ranking: Column) -> Column:
        candidates = F.slice(ranking["platform"], 1, F.size("known") + NUM_SUGGESTIONS)
        return F.slice(F.array_except(candidates, "known"), 1, NUM_SUGGESTIONS)

    def hit_rate(suggestions_col: str) -> Column:
        return F.avg(F.array_contains(suggestions_col, F.col("withheld")).cast("int"))

    predictions = skew_aware_join(
        split_df, genre_rankings, ["genre_primary"], nulls_match=True
    ).select(
        "imdb_id",
        "platform_count",
        "withheld",
        top_unseen_platforms(F.col("ranking")).alias("suggestions"),
        top_unseen_platforms(global_ranking).alias("largest"),
    )
    result = evaluate(
        predictions,
        F.isnotnull("withheld"),
        "share of platforms found",
        hit_rate("suggestions"),
        hit_rate("largest"),
    )
    return replace(result, predictions=result.predictions.drop("largest"))


def _leave_one_out(carried_df: DataFrame) -> DataFrame:
    """Hold out one platform per multi-platform title as ``withheld``, keeping the remaining ones in ``known``."""
    platform_count = F.size("sets")
    return carried_df.withColumn(
        "withheld",
        F.when(platform_count > 1, F.get("sets", hash_bucket(platform_count))),
    ).select(
        "imdb_id",
        "genre_primary",
        platform_count.alias("platform_count"),
        "withheld",
        F.array_except("sets", F.array("withheld")).alias("known"),
    )


def _learn_rankings(split_df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the smoothed platform ranking per primary genre and the global ranking by title count."""
    max_known, total_offers = split_df.agg(
        F.max(F.size("known")), F.sum(F.size("known"))
    ).first()
    # Enough candidates to fill any title's suggestions after excluding its known platforms.
    top_k = (max_known or 0) + NUM_SUGGESTIONS
    offers = split_df.select(
        "genre_primary", F.explode("known").alias("platform"), F.lit(1).alias("weight")
    )
    global_ranking = materialize(_rank_platforms(offers, top_k)).scalar()
    prior = (
        split_df.select("genre_primary")
        .distinct()
        .withColumn("ranking", global_ranking)
        .select("genre_primary", F.inline("ranking"))
        .select(
            "genre_primary",
            "platform",
            (F.col("weight") * _PRIOR_OFFERS / F.lit(total_offers)).alias("weight"),
        )
    )
    counts = offers.groupBy("genre_primary", "platform").agg(
        F.sum("weight").alias("weight")
    )
    return (
        materialize(_rank_platforms(counts.unionByName(prior), top_k, "genre_primary")),
        global_ranking,
    )


def _rank_platforms(weights: DataFrame, top_k: int, *group_cols: str) -> DataFrame:
    """Return each group's ``top_k`` platforms by total weight as a ``ranking`` array of (place, platform, weight)."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("weight"), "platform")
    )
    return (
        weights.groupBy(*group_cols, "platform")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "platform", "weight"))).alias(
                "ranking"
            )
        )
    )
