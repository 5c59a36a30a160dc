"""Binary text classifiers trained on human ratings, using logistic regression on hashed words."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    floor,
    inline,
    least,
    lit,
    log2,
    size,
    struct,
    try_divide,
    when,
)

from threshmill.functions.hashing import uniform_hash
from threshmill.functions.text import extract_letter_tokens
from threshmill.operators.components import ConvergenceError
from threshmill.operators.joins import adaptive_join
from threshmill.operators.quality import with_text_stats
from threshmill.scratch import checkpoint

N_FEATURES = 1 << 16


def majority_labels(ratings: DataFrame, target: str) -> DataFrame:
    """Return the majority ``label`` per ``doc_id`` from distinct 0/1 `target` votes. Drop ties."""
    return (
        ratings.where(col(target).isin(0, 1))
        .distinct()
        .groupBy("doc_id")
        .agg(F.sum(2 * col(target) - 1).alias("lead"))
        .where("lead <> 0")
        .select("doc_id", (col("lead") > 0).cast("int").alias("label"))
    )


def assign_fold(text: Column, n_folds: int) -> Column:
    """Assign a zero-based fold by hashing the text, so duplicates never leak across folds."""
    return floor(uniform_hash(coalesce(text, lit("")), "fold") * n_folds).cast("int")


def with_features(docs: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Replace ``text`` with hashed ``features``: word presence and bucketed text statistics."""
    passthrough_columns = [name for name in docs.columns if name != "text"]
    stats_df = (
        with_text_stats(docs)
        .withColumn("_runs", extract_letter_tokens(coalesce("text", lit(""))))
        .withColumn("_distinct", array_distinct("_runs"))
    )
    scaled_stats = {
        "length": log2(col("n_words") + 1),
        "word_length": least("mean_word_length", lit(12)),
        "letters": col("letter_ratio") * 10,
        "symbols": col("symbol_ratio") * 20,
        "variety": try_divide(size("_distinct"), size("_runs")) * 10,
    }
    bucket_terms = [
        concat_ws("=", lit(name), floor(value)) for name, value in scaled_stats.items()
    ]
    terms_df = stats_df.select(
        *passthrough_columns, concat("_distinct", array(*bucket_terms)).alias("_terms")
    )
    hashing_tf = HashingTF(inputCol="_terms", outputCol="features", binary=True)
    return hashing_tf.setNumFeatures(n_features).transform(terms_df).drop("_terms")


def fit(
    examples: DataFrame,
    n_features: int = N_FEATURES,
    tolerance: float = 1e-4,
    max_passes: int = 500,
) -> LogisticRegressionModel:
    """Fit a logistic regression model on ``features`` and a 0/1 ``label``.

    One empty text per class is added as a prior, so a class with no examples still gets a small
    nonzero probability. Raises `ConvergenceError` if the loss has not converged to within
    `tolerance` after `max_passes` iterations.
    """
    labels = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    prior = with_features(labels.withColumn("text", lit("")), n_features)
    estimator = LogisticRegression(
        regParam=0.003, standardization=False, tol=tolerance, maxIter=max_passes
    )
    model = estimator.fit(examples.select("label", "features").union(prior))
    if model.summary.totalIterations >= max_passes:
        raise ConvergenceError(
            f"The classifier was still improving after {max_passes} passes."
        )
    # Clear the training summary: it references the SparkSession, which can break task serialization.
    model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``probability`` of label 1."""
    passthrough_columns = [name for name in examples.columns if name != "features"]
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(examples).select(*passthrough_columns, probability)


def score_texts(model: LogisticRegressionModel, docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its predicted ``probability``. Supports batch and streaming input."""
    return predict(model, with_features(docs, model.numFeatures))


def with_train_test_split(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` and ``subset``, splitting labelled texts 80/20 into ``train`` and ``test``."""
    is_test = assign_fold(col("text"), 5) == 0
    subset = (
        when(col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    return adaptive_join(docs, labels, ["doc_id"], "left").withColumn("subset", subset)


def fit_on_training_subset(
    labelled: DataFrame, n_features: int = N_FEATURES
) -> LogisticRegressionModel:
    """Fit a model on the rows that `with_train_test_split` assigned to ``train``."""
    train_df = labelled.where("subset = 'train'").select("label", "text")
    return fit(checkpoint(with_features(train_df, n_features)), n_features)


def evaluate_on_test_set(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the ``test`` subset."""
    test_df = scores.where("subset = 'test'")
    counts = test_df.agg(
        count_if(col("label") == 1).alias("n_positive"),
        count_if(col("label") == 0).alias("n_negative"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(test_df) if all(counts.first()) else None
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))


def cross_validate(labelled: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return each row's ``label`` and out-of-fold ``probability``."""
    folds_df = labelled.select(
        "label", "text", assign_fold(col("text"), n_folds).alias("fold")
    )
    examples = checkpoint(with_features(folds_df))

    @inheritable_thread_target(labelled.sparkSession)
    def score_fold(fold: int) -> DataFrame:
        model = fit(examples.where(col("fold") != fold))
        return predict(model, examples.where(col("fold") == fold))

    with ThreadPoolExecutor(n_folds) as pool:
        return reduce(DataFrame.union, pool.map(score_fold, range(n_folds)))


def evaluate_thresholds(
    scores: DataFrame, cutoffs_pct: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Return the good (label 1) and bad documents kept, and the balanced accuracy, per cutoff."""
    is_positive = col("label") == 1

    def count_at_cutoff(cutoff: int) -> Column:
        meets_cutoff = col("probability") >= cutoff / 100
        return struct(
            lit(cutoff).alias("cutoff_pct"),
            count_if(is_positive).alias("n_good"),
            count_if(~is_positive).alias("n_bad"),
            count_if(is_positive & meets_cutoff).alias("good_kept"),
            count_if(~is_positive & meets_cutoff).alias("bad_kept"),
        )

    balanced_accuracy = (
        try_divide("good_kept", "n_good") + 1 - try_divide("bad_kept", "n_bad")
    ) / 2
    return (
        scores.agg(array(*map(count_at_cutoff, cutoffs_pct)).alias("counts"))
        .select(inline("counts"))
        .withColumn("balanced_accuracy", balanced_accuracy)
    )
