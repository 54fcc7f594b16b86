"""Health metrics for crawler requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelyard.functions.instants import MICROS_PER_MINUTE, period_number, utc_day
from reelyard.operators.shaping import union_all
from reelyard.transforms.lookups import PROVIDER_KEY, SEARCH_KEY
from reelyard.vocabulary import HTTP_OK

MAX_ATTEMPTS = 3
_TARGET_KEY = ["source", "target"]


def fetch_health(
    pages: DataFrame, search_responses: DataFrame, provider_responses: DataFrame
) -> DataFrame:
    """Count requests, retries and requests that never succeeded, per source and UTC day.

    A request groups a target's attempts up to the first success or the third attempt, and is attributed to the day
    it started. Attempts are deduplicated by target, timestamp and status.
    """
    attempts = union_all(
        [
            _normalize_attempts("site", pages, ["url"], "page_id"),
            _normalize_attempts("search", search_responses, SEARCH_KEY, "response_id"),
            _normalize_attempts(
                "provider", provider_responses, PROVIDER_KEY, "response_id"
            ),
        ]
    )
    total_requests = F.sum("requests")
    return (
        _count_requests_per_run(_group_attempts_into_runs(attempts))
        .groupBy("day", "source")
        .agg(
            total_requests.alias("requests"),
            (F.sum("attempts") - total_requests).alias("retries"),
            (total_requests - F.count_if("succeeded")).alias("lasting_failures"),
        )
        .withColumn("failure_pct", F.col("lasting_failures") * 100 / F.col("requests"))
    )


def _normalize_attempts(
    source: str, fetches: DataFrame, target_cols: Sequence[str], arrival_col: str
) -> DataFrame:
    dedup_keys = (
        F.lit(source).alias("source"),
        F.to_json(F.struct(*target_cols)).alias("target"),
        "fetched_at",
        "status",
    )
    attempts = fetches.groupBy(*dedup_keys).agg(F.min(arrival_col).alias("arrival"))
    return attempts.withColumn("succeeded", F.col("status").eqNullSafe(HTTP_OK))


def _group_attempts_into_runs(attempts: DataFrame) -> DataFrame:
    """Split each target's attempts into runs after every success and minute, to spread hot keys across tasks."""
    minute_window = Window.partitionBy(*_TARGET_KEY, "minute").orderBy(
        "fetched_at", "arrival"
    )
    return (
        attempts.withColumn("minute", period_number("fetched_at", MICROS_PER_MINUTE))
        .withColumn(
            "run",
            F.count_if("succeeded").over(
                minute_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(*_TARGET_KEY, "minute", "run", utc_day("fetched_at").alias("day"))
        .agg(F.count("*").alias("attempts"), F.max("succeeded").alias("succeeded"))
    )


def _count_requests_per_run(runs: DataFrame) -> DataFrame:
    """Split each run's counts between its own day and the start day of any open request it continues."""
    attempts, succeeded, prior_failures, requests = map(
        F.col, ("attempts", "succeeded", "failed_before", "requests")
    )
    # A run bounded by two successes in the same minute is independent, so it gets its own window partition.
    is_inner_run = (F.col("run") > 0) & succeeded
    preceding_window = (
        Window.partitionBy(*_TARGET_KEY, "inner")
        .orderBy("minute", "run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_success = F.max(F.when(succeeded, F.col("tried_before") + attempts)).over(
        preceding_window
    )
    carryover_attempts = F.least(attempts, F.pmod(-prior_failures, F.lit(MAX_ATTEMPTS)))
    current_counts = F.struct(
        "day", requests, attempts - carryover_attempts, succeeded & (requests > 0)
    )
    carryover_counts = F.struct(
        "open_day", F.lit(0), carryover_attempts, succeeded & (requests == 0)
    )
    counts_schema = (
        "struct<day: date, requests: bigint, attempts: bigint, succeeded: boolean>"
    )
    return (
        runs.withColumn("inner", F.when(is_inner_run, F.struct("minute", "run")))
        .withColumn(
            "tried_before", F.zeroifnull(F.sum(attempts).over(preceding_window))
        )
        .withColumn("failed_before", F.col("tried_before") - F.zeroifnull(last_success))
        .withColumn(
            "requests",
            F.ceil((prior_failures + attempts) / MAX_ATTEMPTS)
            - F.ceil(prior_failures / MAX_ATTEMPTS),
        )
        .withColumn(
            "open_day", F.max(F.when(requests > 0, F.col("day"))).over(preceding_window)
        )
        .select(
            "source",
            F.inline(
                F.array(
                    current_counts.cast(counts_schema),
                    carryover_counts.cast(counts_schema),
                )
            ),
        )
        .filter(attempts > 0)
    )
