"""Cross-fitting: every job is scored by a model that was not trained on its label.

Labelled jobs are split into folds, and each fold is scored by a model trained on the others. Unlabelled
jobs form an extra fold, so their model is trained on all labelled jobs. The out-of-fold scores can then be
used to evaluate the method without label leakage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from skillmarket.functions.text import words
from skillmarket.sources.scratch import materialize_with_metrics

LABELLED_FOLDS = 4
FOLDS = range(LABELLED_FOLDS + 1)


def job_tokens(*columns: str, skills: bool) -> Column:
    """Build a job's distinct feature tokens from its title words, the values of ``columns`` and optionally its skills."""
    column_tokens = array_compact(
        array(*[concat(lit(f"{name}="), name) for name in columns]).cast(
            "array<string>"
        )
    )
    skill_tokens = (
        [transform("skills", lambda skill: concat(lit("skill="), skill))]
        if skills
        else []
    )
    return array_distinct(concat(words("title"), column_tokens, *skill_tokens))


def assign_folds(jobs: DataFrame, tokens: Column, label: Column) -> DataFrame:
    """Materialize each ``job_id`` with its ``tokens`` and nullable ``label``, and assign it a ``fold``."""
    labelled_id = when(col("label").isNotNull(), col("job_id"))
    examples, id_bounds = materialize_with_metrics(
        jobs.select("job_id", tokens.alias("tokens"), label.alias("label")),
        "examples",
        lowest=F.min(labelled_id),
        highest=F.max(labelled_id),
    )
    # Put the min and max labelled ids in different folds, so two labelled jobs give every fold training data.
    fold = (
        when(col("label").isNull(), LABELLED_FOLDS)
        .when(col("job_id") == lit(id_bounds["lowest"]), 0)
        .when(col("job_id") == lit(id_bounds["highest"]), 1)
        .otherwise(pmod(xxhash64("job_id"), lit(LABELLED_FOLDS)))
    )
    return examples.withColumn("fold", fold.cast("int"))
