"""Score documents with models trained on the corpus: language ID, perplexity and classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit

from threshmill.functions.hashing import fingerprint
from threshmill.operators import changes, classifier, language, perplexity
from threshmill.operators.joins import lookup
from threshmill.scratch import materialize
from threshmill.sources.catalog import read_spread, read_table
from threshmill.sources.models import ModelStore
from threshmill.sources.outputs import Outputs

_PROBABILITY_COLUMNS = {"quality": "p_good", "toxic": "p_toxic"}


def build_language_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-language trigram ``profiles``, grouping documents by their declared language."""
    profiles = language.build_profiles(read_spread(spark, data_dir, "corpus_docs"))
    return Outputs(spark, out_dir).table("profiles").overwrite(profiles)


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it matches the declared language."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    predictions = language.identify(docs, language.build_profiles(docs))
    is_match = coalesce(col("predicted_lang") == col("lang"), lit(False))
    return predictions.select(
        "doc_id", "predicted_lang", "coverage", is_match.alias("agrees")
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document perplexity with a per-language bigram model trained on well-rated text."""
    docs = read_spread(spark, data_dir, "corpus_docs")
    training_docs = perplexity.filter_well_rated(
        docs, read_table(spark, data_dir, "doc_ratings")
    )
    return perplexity.score(docs, perplexity.train_bigram_model(training_docs))


def filter_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents above their language's 90th perplexity percentile for removal."""
    flagged = perplexity.apply_perplexity_cutoff(score_perplexity(spark, data_dir))
    return flagged.select("doc_id", "lang", "perplexity", "cutoff", "keep")


def classify_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a quality classifier on human ratings and score the corpus.

    Writes the ``model``, the ``scores`` and the ``held_out`` area under the ROC curve.
    """
    return _classify(spark, data_dir, "quality", Outputs(spark, out_dir))


def classify_toxicity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a toxicity classifier on human ratings and score the corpus.

    Writes the ``model``, the ``scores`` and the ``held_out`` area under the ROC curve.
    """
    return _classify(spark, data_dir, "toxic", Outputs(spark, out_dir))


def classifier_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the quality classifier and report what each threshold would keep and drop."""
    labels = classifier.majority_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    labelled = read_spread(spark, data_dir, "documents").join(labels, "doc_id")
    return classifier.evaluate_thresholds(classifier.cross_validate(labelled))


def annotate_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Write the language, perplexity, quality and toxicity of new documents to ``annotations``.

    Models are loaded from `models_dir`, which defaults to ``models`` in the output directory. The
    corpus and its ratings are read only to train models that have not been saved there yet.
    """
    out = Outputs(spark, out_dir)
    models = Outputs(spark, models_dir or out.path("models"))
    _train_missing_models(models, data_dir)
    upserts = changes.filter_upserts(read_spread(spark, data_dir, "doc_changes"))
    upserts = upserts.fillna({"text": ""}).withColumn(
        "content", fingerprint(col("text"))
    )

    # Deduplicate by content hash so each text is scored once, keyed by its lowest change_id.
    texts = upserts.groupBy("content").agg(
        F.min("change_id").alias("doc_id"), first("text").alias("text")
    )
    texts = materialize(language.identify(texts, models.table("profiles").read()))
    texts_with_lang = texts.withColumnRenamed("predicted_lang", "lang")
    annotations = perplexity.score(texts_with_lang, models.table("bigrams").read())
    for target, column in _PROBABILITY_COLUMNS.items():
        model = ModelStore(spark, models.path(target)).load()
        scores = classifier.score_texts(model, texts.select("doc_id", "text"))
        annotations = annotations.join(scores.toDF("doc_id", column), "doc_id")
    annotations = annotations.join(texts, "doc_id").select(
        "content",
        "predicted_lang",
        "coverage",
        "perplexity",
        *_PROBABILITY_COLUMNS.values()
    )
    change_keys = upserts.select("change_id", "doc_id", "content").distinct()
    annotated = lookup(change_keys, annotations, ["content"]).drop("content")
    return out.table("annotations").overwrite(annotated)


def _train_missing_models(models: Outputs, data_dir: str) -> None:
    spark = models.spark
    read_corpus = partial(read_spread, spark, data_dir, "corpus_docs")
    read_ratings = partial(read_table, spark, data_dir, "doc_ratings")
    if not models.table("profiles").exists():
        build_language_profiles(spark, data_dir, models.root)
    if not models.table("bigrams").exists():
        training_docs = perplexity.filter_well_rated(read_corpus(), read_ratings())
        models.table("bigrams").overwrite(perplexity.train_bigram_model(training_docs))
    for target in _PROBABILITY_COLUMNS:
        store = ModelStore(spark, models.path(target))
        if not store.exists():
            labels = classifier.majority_labels(read_ratings(), target)
            store.save(
                classifier.fit_on_training_subset(
                    classifier.with_train_test_split(read_corpus(), labels)
                )
            )


def _classify(
    spark: SparkSession, data_dir: str, target: str, out: Outputs
) -> DataFrame:
    docs = read_spread(spark, data_dir, "corpus_docs").select("doc_id", "text")
    labels = classifier.majority_labels(
        read_table(spark, data_dir, "doc_ratings"), target
    )
    labelled = classifier.with_train_test_split(docs, labels)
    model = classifier.fit_on_training_subset(labelled)
    ModelStore(spark, out.path("model")).save(model)
    scores = out.table("scores").overwrite(classifier.score_texts(model, labelled))
    out.table("held_out").overwrite(classifier.evaluate_on_test_set(scores))
    return scores
