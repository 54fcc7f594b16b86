"""Key findings for the dashboard's executive summary page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.operators.shaping import union_all
from reelyard.reports.catalog import era_summary
from reelyard.reports.genres import genre_dominance
from reelyard.reports.platforms import platform_kpis


def executive_summary(
    titles: DataFrame, platforms: DataFrame, genre_map: DataFrame
) -> DataFrame:
    """Return the top genre, era and platforms by each report's rounded metrics, including ties."""
    candidates = union_all(
        [
            _unpivot_metrics(
                genre_dominance(genre_map), "genre", best_rated_genre="avg_rating"
            ),
            _unpivot_metrics(era_summary(titles), "era", best_rated_era="avg_rating"),
            _unpivot_metrics(
                platform_kpis(platforms),
                "platform",
                largest_platform="total_titles",
                best_weighted_platform="avg_weighted_score",
                most_diverse_platform="genre_diversity",
            ),
        ]
    )
    rank = F.rank().over(Window.partitionBy("finding").orderBy(F.desc("value")))
    leaders = (
        candidates.filter(F.isnotnull("value"))
        .withColumn("place", rank)
        .filter(F.col("place") == 1)
    )
    return leaders.select("finding", "leader", "value")


def _unpivot_metrics(
    report: DataFrame, dimension_col: str, **metric_by_finding: str
) -> DataFrame:
    metric_cols = [
        F.col(metric).cast("double").alias(finding)
        for finding, metric in metric_by_finding.items()
    ]
    return report.select(F.col(dimension_col).alias("leader"), *metric_cols).unpivot(
        "leader", None, "finding", "value"
    )
