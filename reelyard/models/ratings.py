"""Linear models of ratings."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.measures import exact_sum, mean, ratio
from reelyard.models.effects import ridge_effects
from reelyard.models.evaluation import EvaluationResult, evaluate, is_held_out
from reelyard.sources.scratch import materialize
from reelyard.vocabulary import PLACEHOLDER_RATING, PLACEHOLDER_VOTES, UNKNOWN

EFFECT_PENALTY = 10
FACTORS = {"genre": "genre_primary", "era": "era", "type": "content_type"}

# Small enough for the normal equation solver, which needs only one pass over the titles.
_HASHED_FEATURES = 1_024


def predict_rating(titles: DataFrame) -> EvaluationResult:
    """Predict every title's rating using ridge regression on its attributes.

    The score is the root mean squared error (RMSE), and the baseline always predicts the training mean.
    """
    is_placeholder = F.col("imdb_rating").eqNullSafe(PLACEHOLDER_RATING) & F.col(
        "votes"
    ).eqNullSafe(PLACEHOLDER_VOTES)
    categorical_features = _named_levels(
        content_type=F.col("content_type"),
        genre=F.col("genre_primary"),
        certificate=F.col("certificate"),
        decade=F.floor(F.col("year") / 10),
        length=F.floor(F.col("runtime_min") / 20),
        votes=F.when(~is_placeholder, F.floor(F.log10(F.col("votes") + 1.0) * 2)),
    )
    has_label = (
        F.isnotnull("imdb_rating") & (F.col("imdb_rating") > 0) & ~is_placeholder
    )
    df = titles.select(
        "imdb_id",
        "imdb_rating",
        has_label.alias("labelled"),
        (has_label & is_held_out()).alias("held_out"),
        categorical_features.alias("traits"),
    )
    df = HashingTF(
        numFeatures=_HASHED_FEATURES, inputCol="traits", outputCol="features"
    ).transform(df)
    train_df = df.filter(F.col("labelled") & ~F.col("held_out"))

    training_mean = train_df.agg(mean("imdb_rating")).first()[0]
    if training_mean is None:
        df = df.withColumn("predicted_rating", F.lit(None).cast("double"))
    else:
        model = LinearRegression(
            labelCol="imdb_rating", regParam=0.02, solver="normal"
        ).fit(train_df)
        clipped_prediction = F.least(F.greatest("prediction", F.lit(1.0)), F.lit(10.0))
        df = model.transform(df).withColumn("predicted_rating", clipped_prediction)

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((prediction - F.col("imdb_rating")) ** 2))

    predictions = df.select(
        "imdb_id", "imdb_rating", "labelled", "held_out", "predicted_rating"
    )
    return evaluate(
        predictions,
        F.col("held_out"),
        "rating error",
        rmse(F.col("predicted_rating")),
        rmse(F.lit(training_mean)),
    )


def adjusted_ratings(titles: DataFrame, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Return the mean rating per genre, era and type, both raw and adjusted for the other two factors.

    Ratings are modeled as the global mean plus one effect per factor, fitted by ridge regression. Titles
    with the same levels for all three factors are aggregated into one weighted row.
    """
    title_levels = _named_levels(
        **{factor: F.col(column) for factor, column in FACTORS.items()}
    )
    cells = materialize(
        titles.filter(F.col("imdb_rating") > 0)
        .groupBy(
            *[title_levels[index].alias(factor) for index, factor in enumerate(FACTORS)]
        )
        .agg(F.count("*").alias("weight"), exact_sum("imdb_rating").alias("rating_sum"))
    )
    weighted_mean = ratio("double(sum(rating_sum))", "sum(weight)")
    global_mean = cells.agg(weighted_mean).first()[0] or 0.0
    centered_cells = cells.withColumn(
        "total", F.col("rating_sum").cast("double") - F.col("weight") * global_mean
    )
    level_stats = (
        cells.withColumn("level", F.explode(F.array(*FACTORS)))
        .groupBy("level")
        .agg(F.sum("weight").alias("title_count"), weighted_mean.alias("avg_rating"))
    )
    factor_and_level = F.split("level", "=", 2)
    return level_stats.join(
        ridge_effects(centered_cells, list(FACTORS), penalty), "level"
    ).select(
        factor_and_level[0].alias("factor"),
        factor_and_level[1].alias("level"),
        "title_count",
        "avg_rating",
        (F.col("effect") + global_mean).alias("adjusted_rating"),
    )


def _named_levels(**factors: Column) -> Column:
    """Build an array of ``factor=level`` strings, mapping nulls to the level "Unknown"."""
    levels = {
        name: F.coalesce(level.cast("string"), F.lit(UNKNOWN))
        for name, level in factors.items()
    }
    return F.array(
        *[F.concat(F.lit(f"{name}="), level) for name, level in levels.items()]
    )
