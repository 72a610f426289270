"""Naive Bayes implemented as a count table joined back to the jobs, so it scales to any number of tokens and labels.

Each token's label distribution is smoothed towards the overall one. All labels that never co-occur with a token then
get the same factor, so only observed pairs need a row. Each row holds one out-of-fold value per fold. Sums use
integers or a fixed order, so results are deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    desc,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from skillmarket.functions.text import fingerprint
from skillmarket.models.crossfit import FOLDS
from skillmarket.operators.relational import (
    join_lookup,
    salted_join,
    get_top_n_per_group,
)
from skillmarket.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Smoothing pseudo-count: the overall label distribution has the weight of this many jobs with the token.
SMOOTHING_JOBS = 8.0

# Zero-weight sentinel token added to every job, so the most frequent labels are candidates even if no other token matches.
_ANY = ""
_FIXED_POINT_SCALE = 1e6


def _out_of_fold_sums(value: Column) -> Column:
    return array(
        *[F.sum(when(col("fold") != fold, value).otherwise(0)) for fold in FOLDS]
    )


def _label_shares(training: DataFrame) -> DataFrame:
    """Compute each label's out-of-fold share of examples (``priors``) and of tokens (``shares``), keyed by ``name``."""
    measures = {"priors": lit(1), "shares": size("tokens")}
    counts = training.groupBy("name").agg(
        *[_out_of_fold_sums(value).alias(column) for column, value in measures.items()]
    )
    metrics = {
        f"{column}{fold}": F.sum(col(column)[fold])
        for column in measures
        for fold in FOLDS
    }
    materialized, totals = materialize_with_metrics(counts, "label-counts", **metrics)
    return materialized.withColumns(
        {
            column: array(
                *[
                    col(column)[fold] / (totals[f"{column}{fold}"] or 1)
                    for fold in FOLDS
                ]
            )
            for column in measures
        }
    )


def _compute_token_weights(training: DataFrame, n: int) -> DataFrame:
    """Compute the log ``weights`` and label ``priors`` for each co-occurring ``token`` and label ``name``."""
    labels = _label_shares(training)
    pairs = training.withColumn("token", explode("tokens")).groupBy("token", "name")
    pair_counts = join_lookup(
        pairs.agg(_out_of_fold_sums(lit(1)).alias("counts")), labels, "name", "token"
    )

    def log_weight(count: Column, share: Column) -> Column:
        return when(
            count > 0,
            rint(_FIXED_POINT_SCALE * log1p(count / (SMOOTHING_JOBS * share))).cast(
                "bigint"
            ),
        )

    fold_priors = labels.select(
        "name", "priors", posexplode("priors").alias("fold", "prior")
    )
    top_labels = (
        get_top_n_per_group(fold_priors, ["fold"], n, desc("prior"), "name")
        .select("name", "priors")
        .distinct()
    )
    zero_weights = transform(
        "priors", lambda prior: when(prior > 0, lit(0).cast("bigint"))
    )
    token_weights = pair_counts.select(
        "token",
        "name",
        "priors",
        zip_with("counts", "shares", log_weight).alias("weights"),
    )
    return token_weights.union(
        top_labels.select(lit(_ANY), "name", "priors", zero_weights)
    )


def _rank_cases(cases: DataFrame, token_weights: DataFrame, n: int) -> DataFrame:
    tokens = cases.select(
        "case", "fold", explode(array_append("tokens", _ANY)).alias("token")
    )
    weight, prior = (get(name, "fold") for name in ("weights", "priors"))
    scored = (
        join_lookup(tokens, token_weights, "token", "case")
        .filter(weight.isNotNull())
        .groupBy("case", "name")
        .agg(
            F.max(prior).alias("prior"),
            (log(F.max(prior)) + F.sum(weight) / _FIXED_POINT_SCALE).alias("log_score"),
        )
    )
    rank_window = Window.partitionBy("case").orderBy(desc("log_score"), "name")
    case_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = scored.withColumns(
        {
            "place": row_number().over(rank_window),
            "top": F.max("log_score").over(case_window),
        }
    )
    relative_score = exp(col("log_score") - col("top"))
    unscored_mass = greatest(1 - F.sum("prior").over(case_window), lit(0.0)) * exp(
        -col("top")
    )
    normalized = ranked.withColumn(
        "score",
        relative_score / (F.sum(relative_score).over(case_window) + unscored_mass),
    )
    entries = sort_array(collect_list(struct("place", "name", "score")))
    return (
        normalized.filter(col("place") <= n)
        .groupBy("case")
        .agg(entries.alias("ranking"))
    )


def rank_labels(examples: DataFrame, label_names: Column, n: int) -> DataFrame:
    """Return each example's ``job_id`` and ``label`` with a ``ranking`` of its ``n`` most likely labels.

    ``examples`` is the materialized output of ``assign_folds``, and ``label_names`` is a string array of a labelled
    example's labels. Each ranking entry has a ``name`` and its probability as ``score``. Jobs with the same tokens
    and fold are deduplicated into one ``case`` and scored once.
    """
    training = examples.filter(col("label").isNotNull()).withColumn(
        "name", explode(label_names)
    )
    token_weights = materialize(_compute_token_weights(training, n), "evidence")
    jobs = examples.withColumn("case", fingerprint(to_json(struct("fold", "tokens"))))
    rankings = _rank_cases(
        jobs.select("case", "fold", "tokens").distinct(), token_weights, n
    )
    scored_jobs = salted_join(jobs, rankings, "case", "job_id", "left")
    scores = materialize(
        scored_jobs.select(
            "job_id", "label", coalesce("ranking", array()).alias("ranking")
        ),
        "scores",
    )
    drop_materialized(token_weights)
    return scores
