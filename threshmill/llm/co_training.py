"""Co-train a document quality classifier on a few labels and all unlabelled documents.

Based on Blum and Mitchell, "Combining Labeled and Unlabeled Data with Co-Training" (1998). One
classifier uses only text content, and the other only page metadata. In each round both score every
unlabelled document, and each passes a sample of its confident predictions to the other as
pseudo-labels. Their log-odds are calibrated and then combined using out-of-fold predictions on the
human labels only, so an uninformative view is never confident and gets no weight.

Texts are read once to extract fixed-width features. All later passes read only those features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from threshmill.functions.batches import slice_batches
from threshmill.functions.hashing import uniform_hash
from threshmill.llm.corpus import flatten_to_numpy
from threshmill.llm.logistic import (
    LinearModel,
    fit_logistic_regression,
    sample_labelled_rows,
    predict_out_of_fold,
    probability,
)
from threshmill.llm.words import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    hash_whitespace_words,
)
from threshmill.scratch import materialize, stashed

VIEWS = ("content", "metadata")

_BYTE_SLOTS = 129
_WORD_SLOTS = 128
_METADATA_SLOTS = 128
_N_CONTENT_FEATURES = _BYTE_SLOTS + _WORD_SLOTS + 4
_L2_PENALTY_BY_VIEW = {"content": 0.02, "metadata": 5.0}
_SCORES_SCHEMA = "content double, metadata double, combined double"


@dataclass(frozen=True)
class _CalibratedClassifier:
    """A classifier with a linear calibration of its log-odds (Platt scaling)."""

    classifier: LinearModel
    calibration: LinearModel

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.calibration.margin(self.classifier.margin(features)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """Per-view classifiers and their ensemble. `n_taught` counts each view's pseudo-labels."""

    views: dict[str, _CalibratedClassifier]
    combination: LinearModel
    n_taught: dict[str, int]

    def scores(self, features: Column) -> Column:
        """Return the ``content``, ``metadata`` and ``combined`` probabilities of good quality."""

        def score(feature_structs: pa.Array) -> pa.Array:
            return self._predict(*feature_structs.flatten())

        return arrow_udf(score, _SCORES_SCHEMA)(features)

    def scores_of_text(self, text: Column, metadata: Column) -> Column:
        """Compute `scores` from raw text in a single UDF, so each task needs one Python worker."""

        def score(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
            return self._predict(_encode_content_features(texts), metadata_buckets)

        return arrow_udf(score, _SCORES_SCHEMA)(text, metadata)

    def _predict(self, content: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
        matrices = _build_feature_matrices(content, metadata_buckets)
        margins = [self.views[view].margin(matrices[view]) for view in VIEWS]
        margins.append(self.combination.margin(np.column_stack(margins)))
        return pa.StructArray.from_arrays(
            list(map(probability, margins)), [*VIEWS, "combined"]
        )


@dataclass(frozen=True)
class CoTraining:
    """Co-training estimator for documents and a table of binary ``quality`` labels.

    Metadata features are the columns in `categories`, plus log-scale buckets of the columns in
    `amounts`, the line count and the mean line length. Models are fitted on at most `max_labelled`
    labelled rows. In each of `n_exchanges` rounds, a view may pseudo-label about
    `lessons_per_exchange` more documents, sampled from its predictions that reach `confidence`.

    Null text is treated as empty, and null metadata as a separate category. Labels are handled as
    in `sample_labelled_rows`. Every row is scored, including duplicates and rows with a null id.
    Other columns are ignored. Without labels, all scores are 0.5 and every row is kept.
    """

    categories: Sequence[str] = ("source", "lang")
    amounts: Sequence[str] = ("n_chars",)
    max_labelled: int = 10_000
    n_exchanges: int = 3
    lessons_per_exchange: int = 1000
    confidence: float = 0.9
    n_folds: int = 4
    cutoff: float = 0.5

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``keep`` flag, and overall and per-view scores."""
        features_df = materialize(self.describe(docs))
        scores = self.fit(features_df, labels).scores(col("features"))
        return features_df.select("doc_id", scores.alias("p")).select(
            "doc_id",
            (col("p.combined") >= self.cutoff).alias("keep"),
            col("p.combined").alias("quality_score"),
            *(col(f"p.{view}").alias(f"{view}_score") for view in VIEWS),
        )

    def accepted(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the rows that `score` keeps, with all columns, without shuffling any text."""
        with stashed(self.describe(docs)) as features_df:
            model = self.fit(features_df, labels)
        scores = model.scores_of_text(col("text").cast("string"), self.metadata())
        return docs.where(scores["combined"] >= self.cutoff)

    def metadata(self) -> Column:
        """Return a document's metadata view as an array with one hash bucket index per value."""
        text = col("text").cast("string")
        n_lines = regexp_count(text, lit("\n")) + 1
        numeric_columns = [
            *map(col, self.amounts),
            n_lines,
            octet_length(text) / n_lines,
        ]
        values = [
            *map(col, self.categories),
            *(floor(log2(value)) for value in numeric_columns),
        ]
        buckets = (
            pmod(F.hash(lit(i), value), _METADATA_SLOTS)
            for i, value in enumerate(values)
        )
        return array(*buckets)

    def describe(self, docs: DataFrame) -> DataFrame:
        """Extract the ``features`` of both views for each ``doc_id``."""
        content = arrow_udf(_encode_content_features, "binary")(
            col("text").cast("string")
        )
        features = struct(content.alias("content"), self.metadata().alias("metadata"))
        return docs.select("doc_id", features.alias("features"))

    def fit(self, features_df: DataFrame, labels: DataFrame) -> QualityModel:
        """Co-train on the materialized output of `describe`."""
        sample = sample_labelled_rows(
            features_df, labels, ["quality"], self.max_labelled
        )
        # Assign duplicate texts to the same fold to avoid leakage into out-of-fold predictions.
        fold = pmod(xxhash64("features.content"), lit(self.n_folds))
        sample = sample.withColumn("fold", fold).toArrow().sort_by("doc_id")
        labelled_ids = (
            labels.where(col("quality").isin(0, 1)).select("doc_id").distinct()
        )
        keyed = features_df.withColumn("key", xxhash64("features"))
        unlabelled_pool = keyed.join(labelled_ids, "doc_id", "left_anti").select(
            "key", "features"
        )

        model = _fit_views(sample, dict.fromkeys(VIEWS, sample[:0]))
        positive_rate = (sample["quality"].to_numpy().sum() + 1) / (len(sample) + 2)
        with stashed(unlabelled_pool) as unlabelled:
            for iteration in range(1, self.n_exchanges + 1):
                n_pseudo_labels = iteration * self.lessons_per_exchange
                pseudo_labels = self._lessons(
                    model, unlabelled, n_pseudo_labels, positive_rate
                )
                teachers = pseudo_labels["teacher"].to_numpy()
                pseudo_labels_by_view = {
                    view: pseudo_labels.filter(teachers != view) for view in VIEWS
                }
                model = _fit_views(sample, pseudo_labels_by_view)
        return model

    def _lessons(
        self,
        model: QualityModel,
        unlabelled: DataFrame,
        n_pseudo_labels: int,
        positive_rate: float,
    ) -> pa.Table:
        """Sample about `n_pseudo_labels` confident predictions per view, stratified by class."""
        candidates = materialize(
            unlabelled.select("key", model.scores(col("features")).alias("p"))
            .select("key", "p.*")
            .unpivot("key", list(VIEWS), "teacher", "p")
            .where(greatest("p", 1 - col("p")) >= self.confidence)
            .select("key", "teacher", F.round("p").cast("int").alias("quality"))
            .distinct()
        )
        class_counts = candidates.groupBy("teacher", "quality").count()
        quota = n_pseudo_labels * when(col("quality") == 1, positive_rate).otherwise(
            1 - positive_rate
        )
        sampled = (
            candidates.join(broadcast(class_counts), ["teacher", "quality"])
            .where(uniform_hash(col("key"), "lesson") * col("count") < quota)
            .orderBy("key", "teacher")
            .limit(math.ceil(1.5 * len(VIEWS) * n_pseudo_labels))
        )
        pseudo_labels = unlabelled.join(broadcast(sampled), "key").distinct().toArrow()
        return pseudo_labels.sort_by([("key", "ascending"), ("teacher", "ascending")])


def _fit_views(sample: pa.Table, pseudo_labels: dict[str, pa.Table]) -> QualityModel:
    labels = sample["quality"].to_numpy()
    folds = sample["fold"].to_numpy()
    matrices = _build_feature_matrices(*sample["features"].flatten())

    def fit_view(view: str) -> tuple[_CalibratedClassifier, np.ndarray]:
        x_labelled = matrices[view]
        x_pseudo = _build_feature_matrices(*pseudo_labels[view]["features"].flatten())[
            view
        ]

        def fit(train_rows: np.ndarray | slice) -> LinearModel:
            targets = np.concatenate(
                [labels[train_rows], pseudo_labels[view]["quality"].to_numpy()]
            )
            return fit_logistic_regression(
                np.vstack([x_labelled[train_rows], x_pseudo]),
                targets,
                _L2_PENALTY_BY_VIEW[view],
            )

        oof_margins = predict_out_of_fold(x_labelled, folds, fit)[:, None]
        calibration = _fit_non_negative(oof_margins, labels)
        return _CalibratedClassifier(fit(slice(None)), calibration), calibration.margin(
            oof_margins
        )

    classifiers, margins = zip(*map(fit_view, VIEWS))
    ensemble = _fit_non_negative(np.column_stack(margins), labels)
    pseudo_label_counts = {view: len(table) for view, table in pseudo_labels.items()}
    return QualityModel(dict(zip(VIEWS, classifiers)), ensemble, pseudo_label_counts)


def _fit_non_negative(margins: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit weights for log-odds, zeroing inputs with a negative weight, which can only be noise."""
    has_positive_weight = fit_logistic_regression(margins, labels, 1.0).weights > 0
    return fit_logistic_regression(margins * has_positive_weight, labels, 1.0)


def _build_feature_matrices(
    content: pa.Array, metadata_buckets: pa.Array
) -> dict[str, np.ndarray]:
    metadata = np.zeros((len(metadata_buckets), _METADATA_SLOTS), np.float32)
    if len(metadata_buckets):
        np.put_along_axis(
            metadata,
            flatten_to_numpy(metadata_buckets).reshape(len(metadata_buckets), -1),
            1,
            axis=1,
        )
    content_fp16 = (
        to_bytes_and_offsets(content)[0].view("<f2").reshape(-1, _N_CONTENT_FEATURES)
    )
    return {"content": content_fp16.astype(np.float32), "metadata": metadata}


def _encode_content_features(texts: pa.Array) -> pa.Array:
    features = np.vstack(
        [_compute_text_features(batch) for batch in slice_batches([texts], 1 << 20)]
    ).astype("<f2")
    return from_bytes_and_offsets(
        features, np.arange(len(features) + 1) * features[0].nbytes
    )


def _compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ASCII character frequencies, hashed word frequencies and lexical diversity."""

    def sqrt_frequencies(
        buckets: np.ndarray, sizes: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(sizes)) * n_buckets, sizes) + buckets
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_buckets).reshape(
            -1, n_buckets
        )
        return np.sqrt(counts / sizes.clip(1)[:, None])

    data, offsets = to_bytes_and_offsets(texts)
    words = hash_whitespace_words(texts)
    bigrams = words.shingles(2, short_as_one=True)
    word_frequencies = sqrt_frequencies(
        (words.values % _WORD_SLOTS).astype(int), words.sizes, _WORD_SLOTS
    )
    return np.column_stack(
        [
            sqrt_frequencies(
                np.minimum(data, _BYTE_SLOTS - 1), np.diff(offsets), _BYTE_SLOTS
            ),
            word_frequencies,
            word_frequencies.max(axis=1),
            np.log1p(words.distinct().sizes) / np.log1p(words.sizes.clip(1)),
            bigrams.distinct().sizes / bigrams.sizes.clip(1),
            1 / np.sqrt(1 + words.sizes),
        ]
    )
