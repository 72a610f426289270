"""Predict job attributes missing from the source: category, salary and skills lost to text truncation."""

from functools import partial, reduce

from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    percentile_approx,
    posexplode,
    rint,
    size,
    stddev_pop,
    unwrap_udt,
    when,
    zip_with,
)

from skillmarket.functions.stats import clamp, percent
from skillmarket.functions.values import is_unknown_category
from skillmarket.models.crossfit import FOLDS, assign_folds, job_tokens
from skillmarket.models.naive_bayes import rank_labels
from skillmarket.operators.demand import top_skills
from skillmarket.operators.gaps import market_list
from skillmarket.operators.job_views import collect_skills_per_job, with_skills
from skillmarket.operators.relational import collect_bounded_list
from skillmarket.session import run_concurrently
from skillmarket.sources.scratch import materialize
from skillmarket.sources.warehouse import Warehouse

# Yearly salaries outside this range are hourly or monthly amounts, or typos.
PLAUSIBLE_SALARY = (10_000.0, 300_000.0)

# Ridge penalty as a job count: the coefficient of a token seen in this many jobs is shrunk by half.
SHRINKAGE_JOBS = 1.0

# Hash buckets per distinct token in the salary model, sized to keep collisions rare.
WEIGHTS_PER_TOKEN = 32


def predict_category(warehouse: Warehouse) -> DataFrame:
    """Predict each job's category from its title and skills, returned with ``known_category`` and ``confidence``."""
    label = when(~is_unknown_category(), col("category"))
    jobs = with_skills(warehouse.jobs, warehouse.job_skills)
    top_prediction = get("ranking", 0)
    return rank_labels(
        assign_folds(jobs, job_tokens(skills=True), label), array("label"), n=1
    ).select(
        "job_id",
        col("label").alias("known_category"),
        top_prediction["name"].alias("predicted_category"),
        top_prediction["score"].alias("confidence"),
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled job count, the accuracy and the majority-class baseline."""
    correct_count = count_if(col("predicted_category") == col("known_category"))
    return (
        predictions.filter(col("known_category").isNotNull())
        .groupBy("known_category")
        .agg(count("*").alias("jobs"), correct_count.alias("right"))
        .agg(
            F.sum("jobs").alias("labelled_jobs"),
            percent(F.sum("right"), F.sum("jobs")).alias("accuracy_pct"),
            percent(F.max("jobs"), F.sum("jobs")).alias("baseline_pct"),
        )
    )


def estimate_salary(warehouse: Warehouse) -> DataFrame:
    """Estimate each job's salary from its title, location, category and skills.

    The result includes ``stated_salary`` where plausible. Salaries predicted by the source are excluded from training.
    """
    has_valid_salary = col("salary_min").between(*PLAUSIBLE_SALARY) & ~col(
        "salary_is_predicted"
    ).eqNullSafe(True)
    label = when(has_valid_salary, col("salary_min").cast("double"))
    jobs = with_skills(warehouse.jobs, warehouse.job_skills)
    examples = assign_folds(
        jobs, job_tokens("location", "category", skills=True), label
    )
    predict_fold = partial(_regress_salary, _with_features(examples))
    estimates = run_concurrently(
        warehouse.spark, *(partial(predict_fold, fold) for fold in FOLDS)
    )
    return materialize(
        reduce(DataFrame.union, estimates).toDF(
            "job_id", "stated_salary", "estimated_salary"
        ),
        "scores",
    )


def _with_features(examples: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed tokens, dropping hash buckets that no labelled job uses.

    Unused buckets would keep a weight of 0 but still be broadcast and collected in every solver iteration.
    """
    is_labelled = col("label").isNotNull()
    vocab_size = (
        examples.filter(is_labelled).select(explode("tokens")).distinct().count()
    )
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=WEIGHTS_PER_TOKEN * (vocab_size + 1),
    )
    hashed = hashing_tf.transform(examples)
    if not vocab_size:
        return hashed
    vector = unwrap_udt(col("features"))
    buckets = zip_with(
        vector["indices"].cast("array<string>"),
        vector["values"].cast("array<int>"),
        array_repeat,
    )
    bucketed = hashed.withColumn("slots", flatten(buckets)).drop("features")
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=vocab_size
    ).fit(bucketed.filter(is_labelled))
    return vectorizer.transform(bucketed)


def _regress_salary(vectors: DataFrame, fold: int) -> DataFrame:
    """Predict salaries for ``fold`` with a ridge regression trained on the other folds.

    The target is log salary, since seniority and location affect pay multiplicatively.
    """
    training = vectors.filter(
        col("label").isNotNull() & (col("fold") != fold)
    ).withColumn("label", log("label"))
    holdout = vectors.filter(col("fold") == fold)
    training_count, label_stddev = training.agg(count("*"), stddev_pop("label")).first()
    if not training_count:
        return holdout.select("job_id", "label", lit(None).cast("double"))
    # MLlib divides the penalty by the standard deviation of the labels.
    penalty = SHRINKAGE_JOBS * label_stddev / training_count
    model = LinearRegression(
        solver="l-bfgs", maxIter=30, regParam=penalty, standardization=False
    ).fit(training)
    estimate = clamp(rint(exp("prediction")), *PLAUSIBLE_SALARY)
    return model.transform(holdout).select("job_id", "label", estimate)


def salary_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the labelled job count and the mean absolute errors of the model and a median baseline."""
    labelled = estimates.filter(col("stated_salary").isNotNull())
    median = labelled.agg(percentile_approx("stated_salary", 0.5)).scalar()
    return labelled.withColumn("median", median).agg(
        count("*").alias("labelled_jobs"),
        avg(F.abs(col("estimated_salary") - col("stated_salary"))).alias("mean_error"),
        avg(F.abs(col("median") - col("stated_salary"))).alias("baseline_error"),
    )


def predict_hidden_skills(warehouse: Warehouse, n: int = 3) -> DataFrame:
    """Predict each job's ``n`` most likely skills from its title and category, ranked by ``place``."""
    label = when(size("skills") > 0, col("skills"))
    jobs = with_skills(warehouse.jobs, warehouse.job_skills)
    # If the model ranks fewer than n skills, pad with the top skills overall, using a score of 0.
    skill_names = F.slice(
        array_union("ranking.name", F.slice(market_list(warehouse.job_skills), 1, n)),
        1,
        n,
    )
    return (
        rank_labels(
            assign_folds(jobs, job_tokens("category", skills=False), label),
            col("label"),
            n,
        )
        .select("job_id", "ranking", posexplode(skill_names).alias("pos", "skill_name"))
        .select(
            "job_id",
            (col("pos") + 1).alias("place"),
            "skill_name",
            coalesce(get("ranking.score", "pos"), lit(0.0)).alias("score"),
        )
    )


def suggestion_hit_rate(
    suggestions: DataFrame, job_skills: DataFrame, n: int = 3
) -> DataFrame:
    """Return one row with the count of jobs with skills and the percentage with at least one correct suggestion.

    ``baseline_pct`` is the hit rate of always suggesting the overall top ``n`` skills.
    """
    baseline_skills = collect_bounded_list(top_skills(job_skills, n), "skill_name")
    hits = (
        suggestions.join(job_skills, ["job_id", "skill_name"])
        .select("job_id", lit(True).alias("hit"))
        .distinct()
    )
    return (
        collect_skills_per_job(job_skills)
        .join(hits, "job_id", "left")
        .withColumn("baseline_hit", arrays_overlap("skills", baseline_skills))
        .agg(
            count("*").alias("labelled_jobs"),
            percent(count("hit"), count("*")).alias("hit_pct"),
            percent(count_if("baseline_hit"), count("*")).alias("baseline_pct"),
        )
    )
