"""Queries that fit a model to the stored catalog. Holdout metrics and their baselines are logged."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.models import genres, platforms, ratings, segments
from reelyard.queries.inputs import load_genre_rules
from reelyard.sources.tables import read_table


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ratings by genre, era and content type, each time controlling for the other two."""
    return ratings.adjusted_ratings(read_table(spark, data_dir, "titles"))


def predict_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's rating from its attributes, for better imputation than a median or a placeholder."""
    return ratings.predict_rating(read_table(spark, data_dir, "titles")).predictions


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a standard primary genre from each title's plot."""
    return genres.predict_genre(
        read_table(spark, data_dir, "titles"), load_genre_rules(spark, data_dir)
    ).predictions


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles into eight segments by rating, popularity, age and runtime."""
    return segments.title_segments(read_table(spark, data_dir, "titles"))


def suggest_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three additional platforms for each title already available on a platform."""
    offers = read_table(spark, data_dir, "platforms")
    titles = read_table(spark, data_dir, "titles")
    return platforms.suggest_platforms(offers, titles).predictions
