"""Language identification with an interpolated Kneser-Ney character model per language (Chen and Goodman, 1998).

Spark counts the n-grams of all training texts and derives the continuation counts, discounts and probabilities.
The most frequent n-grams, up to a fixed limit, are collected into sorted hash arrays and broadcast. Each text is
assigned the language with the lowest bits per character, and is flagged if that value is still unusually high.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.columns import collection_literal
from reelyard.llm.arrays import row_slices, split_batches
from reelyard.llm.character_models import Order, cross_entropies, extract_ngrams
from reelyard.llm.columns import unwrap_rows, wrap_rows
from reelyard.llm.workers import cache_per_worker
from reelyard.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Text length boundaries. Each resulting band gets its own rejection threshold.
_LENGTH_BANDS = (64, 512)
_MIN_TEXTS_PER_LIMIT = 20
_CALIBRATION_ONE_IN = 10


@dataclass(frozen=True)
class LanguageModels:
    """Each language's n-gram tables by order, and its rejection threshold in bits per character for each length band."""

    order: int
    models: Mapping[str, Sequence[Order]]
    limits: Mapping[str, Sequence[float | None]]


def fit_language_models(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 4_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Fit a model per language from ``text`` and ``lang``, ignoring rows with a null in either or with no letters.

    A tenth of the texts is held out to calibrate thresholds that reject about ``false_rejection_rate`` of each
    language's own texts. A language with too few texts for a holdout set is never rejected. ``max_grams`` caps the
    combined size of all models; the probability mass of pruned n-grams goes to the lower orders.
    """
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
    doc_counts = dict(
        docs.dropna(subset="lang")
        .groupBy("lang")
        .count()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    calibration_langs = [
        lang
        for lang, count in doc_counts.items()
        if count >= _CALIBRATION_ONE_IN * _MIN_TEXTS_PER_LIMIT
    ]
    # Split by text hash so that duplicates of training texts cannot leak into the holdout set.
    is_holdout = F.col("lang").isin(calibration_langs) & (
        F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_ONE_IN)) == 0
    )

    with scratch_scope(docs.sparkSession):
        partial_counts = labelled.withColumn("is_spared", is_holdout).mapInArrow(
            partial(_count_ngrams, order),
            "lang string, is_spared boolean, gram string, count bigint",
        )
        counts = materialize(
            partial_counts.groupBy("lang", "is_spared", "gram").agg(
                F.sum("count").alias("count")
            )
        )
        holdout_only_langs = [
            row.lang
            for row in counts.groupBy("lang").agg(F.min("is_spared")).collect()
            if row[1]
        ]
        counts = counts.filter(
            ~F.col("is_spared") | F.col("lang").isin(holdout_only_langs)
        ).drop("is_spared")
        ngrams = _discounted_probabilities(
            counts, order, max(max_grams // max(len(doc_counts) * order, 1), 1)
        ).toArrow()

    fitted = LanguageModels(order, _build_hash_arrays(ngrams, order), limits={})
    return replace(
        fitted,
        limits=_calibrate(labelled.filter(is_holdout), fitted, false_rejection_rate),
    )


def identify_languages(docs: DataFrame, fitted: LanguageModels) -> DataFrame:
    """Predict each document's language from its full ``text``, in one scan and without a shuffle.

    * ``lang_pred``: the language with the lowest cross-entropy, with ties broken by name. It is ``und`` if the text
      is null or has no letters, or if no model was fitted.
    * ``score``: that language's normalized confidence, from 0 to 1; 0 for ``und``.
    * ``bits_per_char``: its cross-entropy; null for ``und``.
    * ``is_rejected``: the text is ``und`` or its cross-entropy exceeds the calibrated threshold, so it is probably
      not in any known language.
    """
    prediction = F.col("verdict")
    thresholds = collection_literal(
        {lang: list(limits) for lang, limits in fitted.limits.items()},
        "map<string, array<double>>",
    )
    threshold = F.get(
        F.try_element_at(thresholds, prediction["lang"]), prediction["band"]
    )
    return unwrap_rows(
        wrap_rows(docs, verdict=_prediction_column(docs, fitted)),
        lang_pred=F.coalesce(prediction["lang"], F.lit(UNDETERMINED)),
        score=F.coalesce(prediction["score"], F.lit(0.0)),
        bits_per_char=prediction["bits"],
        is_rejected=prediction["lang"].isNull()
        | F.coalesce(prediction["bits"] > threshold, F.lit(False)),
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the highest-order n-grams, pre-aggregating within each batch."""
    for batch in batches:
        for key in (
            pa.table(batch).group_by(["lang", "is_spared"]).aggregate([]).to_pylist()
        ):
            texts = batch.filter(
                pc.and_(*[pc.equal(batch[name], value) for name, value in key.items()])
            )
            partial_counts = []
            for chunk in split_batches([texts]):
                ngrams = extract_ngrams(chunk["text"], order)
                ngram_strings = pa.array(
                    ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                )
                partial_counts.append(
                    pa.table({"gram": ngram_strings, "count": np.bincount(ngrams.ids)})
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = {
                name: pa.repeat(value, len(totals)) for name, value in key.items()
            }
            yield from pa.table(
                columns | {"gram": totals["gram"], "count": totals["count_sum"]}
            ).to_batches()


def _discounted_probabilities(
    counts: DataFrame, order: int, max_grams_per_order: int
) -> DataFrame:
    """Compute discounted n-gram probabilities (``share``), at most ``max_grams_per_order`` per language and order.

    Lower orders use continuation counts: the number of distinct characters that precede an n-gram.
    """
    suffixes = F.array(
        *[F.right("gram", F.lit(length)) for length in range(2, order + 1)]
    ).cast("array<string>")
    distinct_suffixes = counts.select(
        "lang", F.explode(suffixes).alias("gram")
    ).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        "lang", F.substring("gram", 2, order).alias("gram")
    ).count()
    ngrams = materialize(
        counts.unionByName(continuation_counts).withColumn("length", F.length("gram"))
    )

    # Prune whole buckets of n-grams with similar counts. Buckets are salted so that ties can be partially retained.
    count = F.col("count")
    order_window = Window.partitionBy("lang", "length")
    ngrams = ngrams.withColumn(
        "class", F.floor(8 * F.log2(count)) * 16 + F.pmod(F.xxhash64("gram"), F.lit(16))
    )
    aggregations = {
        "size": F.count("*"),
        "once": F.count_if(count == 1),
        "twice": F.count_if(count == 2),
    }
    buckets = ngrams.groupBy("lang", "length", "class").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    within_budget = (
        F.sum("size").over(order_window.orderBy(F.desc("class"))) <= max_grams_per_order
    )
    discount = (F.sum("once") + 1) / (F.sum("once") + 2 * F.sum("twice") + 2)
    order_stats = buckets.withColumn(
        "kept", F.when(within_budget, F.col("class"))
    ).groupBy("lang", "length")
    order_stats = order_stats.agg(
        F.min("kept").alias("lowest_class"), discount.alias("discount")
    )

    context_total = F.sum(count).over(
        Window.partitionBy("lang", F.left("gram", F.col("length") - 1))
    )
    ngram_stats = ngrams.withColumn("total", context_total).join(
        F.broadcast(order_stats), ["lang", "length"]
    )
    probability = (count - F.col("discount")) / F.col("total")
    return ngram_stats.filter("class >= lowest_class").select(
        "lang", "length", "gram", probability.alias("share")
    )


def _build_hash_arrays(ngrams: pa.Table, order: int) -> dict[str, list[Order]]:
    def build_order(rows: pa.Table, length: int) -> Order:
        rows = rows.filter(pc.field("length") == length)
        code_points = np.frombuffer(
            "".join(rows["gram"].to_pylist()).encode("utf-32-le"), np.uint32
        )
        return Order.of(code_points.reshape(-1, length), rows["share"].to_numpy())

    languages = sorted(ngrams["lang"].unique().to_pylist())
    by_language = (
        (lang, ngrams.filter(pc.field("lang") == lang)) for lang in languages
    )
    return {
        lang: [build_order(rows, length) for length in range(1, order + 1)]
        for lang, rows in by_language
    }


def _prediction_column(docs: DataFrame, fitted: LanguageModels) -> Column:
    """Build a struct of the predicted ``lang``, ``bits``, ``score`` and length ``band``; null if undetermined."""
    schema = "lang string, bits double, score double, band int"
    if not fitted.models:
        return F.lit(None).cast(f"struct<{schema}>")
    get_models = cache_per_worker(
        docs.sparkSession, partial(list, tuple(fitted.models.values()))
    )
    languages = list(fitted.models)
    order = fitted.order

    @F.arrow_udf(schema)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                _predict_batch(texts[rows], languages, get_models(), order)
                for rows in row_slices(texts)
            )

    return predict_language(F.make_valid_utf8("text"))


def _predict_batch(
    texts: pa.Array, languages: list[str], models: Sequence[Sequence[Order]], order: int
) -> pa.StructArray:
    ngrams = extract_ngrams(texts, order)
    lengths = np.diff(ngrams.bounds)
    entropies = cross_entropies(models, ngrams)
    min_entropy = entropies.min(axis=1)
    # Neighboring characters are strongly correlated, so scale by the square root of the length rather than the length.
    likelihoods = np.exp2(
        (min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None]
    )
    band = np.searchsorted(_LENGTH_BANDS, lengths, "right").astype(np.int32)
    columns = [
        pa.array(languages).take(entropies.argmin(axis=1)),
        min_entropy,
        1 / likelihoods.sum(axis=1),
        band,
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang", "bits", "score", "band"], mask=pa.array(lengths == 0)
    )


def _calibrate(
    holdout: DataFrame, fitted: LanguageModels, false_rejection_rate: float
) -> dict[str, list[float | None]]:
    """Compute a rejection threshold per language and length band.

    Each is a cross-entropy quantile of correctly classified texts. Sparse bands use the language's overall quantile.
    """
    predictions = holdout.select(
        F.col("lang").alias("truth"),
        F.inline(F.array(_prediction_column(holdout, fitted))),
    )
    # Rounding bounds the number of distinct values that an exact percentile has to keep in memory.
    threshold = F.percentile(
        F.ceil(F.col("bits") * 100) / 100, 1 - false_rejection_rate
    ).alias("limit")
    stats = (
        predictions.filter("lang = truth")
        .rollup("lang", "band")
        .agg(threshold, F.count("*").alias("texts"))
    )
    thresholds = {
        (row.lang, row.band): row.limit
        for row in stats.filter(F.col("texts") >= _MIN_TEXTS_PER_LIMIT).collect()
    }
    bands = range(len(_LENGTH_BANDS) + 1)
    return {
        lang: [
            thresholds.get((lang, band), thresholds.get((lang, None))) for band in bands
        ]
        for lang in fitted.models
    }
