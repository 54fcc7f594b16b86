"""Genre classification from plot text."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.text import is_present
from reelyard.models.evaluation import EvaluationResult, evaluate, is_held_out
from reelyard.operators.sizing import repartition_small_input
from reelyard.sources.genre_rules import GenreRules

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_WORD_FEATURES = 2**14


def predict_genre(titles: DataFrame, rules: GenreRules) -> EvaluationResult:
    """Predict a standard genre for every title with a plot, using binary bag-of-words features.

    Uses complement naive Bayes (Rennie et al., 2003), which avoids standard naive Bayes' bias toward the largest
    classes. The score is accuracy, and the baseline always predicts the most frequent genre.
    """
    label = F.when(F.col("genre_primary").isin(*rules.standard), F.col("genre_primary"))
    df = repartition_small_input(
        titles.filter(is_present("plot")).select(
            "imdb_id", label.alias("label"), "plot"
        )
    ).withColumns(
        {
            "held_out": F.isnotnull("label") & is_held_out(),
            "words": F.regexp_extract_all(
                F.lower("plot"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
            ),
        }
    )
    df = HashingTF(
        numFeatures=_NUM_WORD_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    ).transform(df)
    train_df = df.filter(F.isnotnull("label") & ~F.col("held_out"))

    # Collects at most one row per standard genre, most frequent first.
    genres = [
        row.label
        for row in train_df.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .collect()
    ]
    if genres:
        indexed_df = train_df.withColumn(
            "genre_number", F.array_position(F.lit(genres), F.col("label")) - 1
        )
        model = NaiveBayes(labelCol="genre_number", modelType="complement").fit(
            indexed_df
        )
        predicted_genre = F.get(F.lit(genres), F.col("prediction").cast("int"))
        df = model.transform(df).withColumn("predicted_genre", predicted_genre)
    else:
        df = df.withColumn("predicted_genre", F.lit(None).cast("string"))

    def accuracy(prediction: Column) -> Column:
        return F.avg((prediction == F.col("label")).cast("int"))

    predictions = df.select("imdb_id", "label", "held_out", "predicted_genre")
    majority_class = F.lit(genres[0] if genres else None)
    return evaluate(
        predictions,
        F.col("held_out"),
        "genre accuracy",
        accuracy(F.col("predicted_genre")),
        accuracy(majority_class),
    )
