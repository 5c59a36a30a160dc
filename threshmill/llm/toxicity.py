"""Score categories of toxicity with a chain of linear classifiers.

After Read et al., "Classifier Chains for Multi-label Classification" (2011). Each link predicts one
category from a text's words and from the probabilities of all earlier categories. A link is trained
on out-of-fold probabilities, which are as unsure as those that it will meet on unseen texts.

A link uses only words that go with its category far beyond chance, and only their presence. So an
insult weighs the same in a text of any length, and a long clean text gathers no false evidence. The
beginning of a word counts as a word too, which carries what is learned over to its other forms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    lit,
    ln,
    pmod,
    struct,
    when,
    xxhash64,
)

from threshmill.functions.batches import slice_batches
from threshmill.llm.logistic import (
    LinearModel,
    fit_logistic_regression,
    sample_labelled_rows,
    predict_out_of_fold,
    probability,
)
from threshmill.llm.rows import sanitize_utf8, select_id_and_text
from threshmill.llm.words import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    hash_alphanumeric_words,
    concat_ranges,
    stem_lengths,
    hash_words_and_stems,
)
from threshmill.operators.exact_copies import find_exact_duplicates
from threshmill.operators.joins import adaptive_join
from threshmill.scratch import materialize

# Everyday English words that are typical of each kind of abuse.
SEED_WORDS = {
    "insult": "clown dumb fool idiot idiots imbecile jerk loser losers moron morons stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash useless vermin worthless".split(),
    "obscenity": "asshole bastard bitch bullshit crap fuck fucking shit".split(),
    "threat": "beat destroy hurt kill murder shoot stab strangle".split(),
}

_L2_PENALTY = 0.1
# Chance gives a word this much evidence with a probability under e ** -9.
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
# With few labels words fall short of that, so some weaker ones may explain the remaining texts.
_WEAK_EVIDENCE, _MAX_WEAK_WORDS = 4.0, 24


@dataclass(frozen=True)
class _CategoryClassifier:
    """A linear model of some `words`, the strongest of them in a text, and earlier probabilities.

    `words` and `earlier` are columns of the chain's features. With `strengths`, one unmistakable
    word suffices, even if the examples always had several.
    """

    words: np.ndarray
    strengths: np.ndarray
    earlier: slice
    model: LinearModel | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        present = features[:, self.words]
        strongest = (present * self.strengths).max(axis=1, initial=0)
        return np.column_stack([present, strongest, features[:, self.earlier]])

    def margin(self, features: np.ndarray) -> np.ndarray:
        return self.model.margin(self.inputs(features))


@dataclass(frozen=True)
class ClassifierChain:
    """The hashes of the words that matter, and one link for each category, in order."""

    vocabulary: np.ndarray
    links: dict[str, _CategoryClassifier]

    def probabilities(self, text: Column) -> Column:
        """A struct with the probability of each category. A null text counts as empty."""

        def predict_some(texts: pa.Array) -> pa.Array:
            features = _build_presence_matrix(texts, self.vocabulary).astype(np.float32)
            for link in self.links.values():
                features = _append_column(features, probability(link.margin(features)))
            predicted = features[:, len(self.vocabulary) :].astype(np.float64)
            return pa.StructArray.from_arrays(list(predicted.T), list(self.links))

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [predict_some(some) for some in slice_batches([texts], 1 << 20)]
            )

        schema = ", ".join(f"`{category}`: double" for category in self.links)
        return arrow_udf(predict, f"struct<{schema}>")(sanitize_utf8(text))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    max_labelled: int = 20_000,
    cutoff: float = 0.5,
) -> DataFrame:
    """Per row ``doc_id``, whether it is ``toxic``, ``p_toxic`` and ``p_<category>`` for the rest.

    The chain starts with the 0/1 column ``toxic`` of `labels`, read as by `labelled_sample`, and
    is fitted on at most `max_labelled` rows. Finer labels are rare, so a toxic text is taken as an
    example of each category whose `seed_words` it uses. With finer labels, call `fit_chain`.

    Every row is scored, also if repeated or with a null id, and other columns play no part. A null
    text counts as empty, and bytes that are not UTF-8 as punctuation. Without any labels all
    probabilities are 0.5, and nothing is toxic.
    """
    docs = select_id_and_text(docs)
    examples = sample_labelled_rows(docs, labels, ["toxic"], max_labelled)
    for category, words in seed_words.items():
        any_word = "|".join(rf"\Q{word}\E" for word in words)
        uses_seed = col("text").rlike(rf"(?iu)\b(?:{any_word})\b")
        examples = examples.withColumn(
            category, when((col("toxic") == 1) & uses_seed, 1).otherwise(0)
        )
    chain = fit_classifier_chain(examples, ["toxic", *seed_words])
    return docs.select("doc_id", chain.probabilities(col("text")).alias("p")).select(
        "doc_id",
        (col("p.toxic") > cutoff).alias("toxic"),
        *(col("p")[category].alias(f"p_{category}") for category in chain.links),
    )


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 5,
    max_words: int = 500,
) -> ClassifierChain:
    """Fit the `categories` in order, on a `labelled_sample` of texts with a column for each.

    A null label leaves a row out of that link only. All links together use up to `max_words`.
    """
    text = sanitize_utf8(col("text")).alias("text")
    examples = _drop_near_duplicates(
        materialize(examples.select("doc_id", text, *categories))
    )
    vocabulary = _select_vocabulary(examples, categories, max_words)

    def pack_presence(texts: pa.Array) -> pa.Array:
        rows = np.vstack(
            [
                _build_presence_matrix(some, vocabulary)
                for some in slice_batches([texts], 1 << 20)
            ]
        )
        bits = np.packbits(rows, axis=1)
        return from_bytes_and_offsets(bits, np.arange(len(bits) + 1) * bits.shape[1])

    sample = examples.select(
        "doc_id",
        pmod(xxhash64("text"), lit(n_folds)).alias("fold"),
        arrow_udf(pack_presence, "binary")("text").alias("bits"),
        struct(*(coalesce(name, lit(-1)).alias(name) for name in categories)).alias(
            "labels"
        ),
    )
    sample = sample.toArrow().sort_by("doc_id")
    bits = to_bytes_and_offsets(sample["bits"])[0].reshape(
        len(sample), -(-len(vocabulary) // 8)
    )
    features = np.unpackbits(bits, axis=1, count=len(vocabulary)).astype(np.float32)
    folds, links = sample["fold"].to_numpy(), {}
    for category, labels in zip(categories, sample["labels"].flatten()):
        links[category], unseen = _fit_category_classifier(
            features, labels.to_numpy(), folds, vocabulary
        )
        features = _append_column(features, probability(unseen))
    return ClassifierChain(vocabulary, links)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop texts that share one of their lowest shingles and their labels with an earlier one.

    Otherwise every word of a much-copied text would seem to tell its category.
    """

    def lowest(texts: pa.Array) -> pa.Array:
        sets = hash_alphanumeric_words(texts).shingles(8, short_as_one=True).distinct()
        return sets.where(concat_ranges(0, sets.sizes) < 4).to_arrow()

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [lowest(some) for some in slice_batches([texts], 1 << 20)]
        )

    shingles = explode_outer(arrow_udf(sketch, "array<bigint>")("text"))
    key = xxhash64("_shingle", *examples.drop("doc_id", "text").columns).alias(
        "content"
    )
    copies = find_exact_duplicates(
        materialize(examples.withColumn("_shingle", shingles).select("doc_id", key))
    )
    return adaptive_join(examples, copies.select("doc_id"), ["doc_id"], "left_anti")


def _fit_category_classifier(
    features: np.ndarray, labels: np.ndarray, folds: np.ndarray, vocabulary: np.ndarray
) -> tuple[_CategoryClassifier, np.ndarray]:
    """A link, and its out-of-fold log-odds. Words are chosen anew without each fold."""
    n_words = len(vocabulary)
    lengths = stem_lengths(vocabulary)

    def fit(chosen: np.ndarray | bool) -> _CategoryClassifier:
        rows = chosen & (labels >= 0)
        words = _select_word_features(features[:, :n_words], rows, labels == 1)
        words = words[
            ~_find_redundant_stems(
                features[np.ix_(rows & (labels == 1), words)], lengths[words]
            )
        ]
        marked = np.float32([rows & (labels == 1), rows & (labels == 0)])
        n_positive, n_negative = marked @ features[:, words]
        strengths = np.log1p(n_positive / (n_negative + 1))
        link = _CategoryClassifier(words, strengths, slice(n_words, None))
        return replace(
            link,
            model=fit_logistic_regression(
                link.inputs(features[rows]), labels[rows], _L2_PENALTY
            ),
        )

    return fit(True), predict_out_of_fold(features, folds, fit)


def _select_word_features(
    present: np.ndarray, rows: np.ndarray, is_positive: np.ndarray
) -> np.ndarray:
    """The columns with strong evidence in the marked rows, then the best for the texts left."""
    share = (rows & is_positive).sum() / max(rows.sum(), 1)

    def evidence_among(some: np.ndarray) -> np.ndarray:
        n_texts, n_positive = np.float32([some, some & is_positive]) @ present
        telling = n_positive > n_texts * share
        evidence = np.zeros(present.shape[1])
        evidence[telling] = _log_likelihood_ratio(
            n_positive[telling], n_texts[telling] * share, np.log
        )
        return evidence

    is_chosen = evidence_among(rows) >= _MIN_LOG_LIKELIHOOD_RATIO
    for _ in range(_MAX_WEAK_WORDS):
        is_explained = is_positive & (present @ is_chosen > 0)
        evidence = evidence_among(rows & ~is_explained)
        if evidence.max(initial=0) < _WEAK_EVIDENCE:
            break
        is_chosen[evidence.argmax()] = True
    return np.flatnonzero(is_chosen)


def _find_redundant_stems(in_positives: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Marks stems that hardly occur without one longer form. They could only hit harmless words."""
    together = in_positives.T @ in_positives
    return ((together >= 0.8 * together.diagonal()) & (lengths[:, None] > lengths)).any(
        axis=0
    )


def _select_vocabulary(
    examples: DataFrame, categories: Sequence[str], max_words: int
) -> np.ndarray:
    """The hashes of the words with the most evidence for any category."""

    def word_sets(texts: pa.Array) -> pa.Array:
        slices = slice_batches([texts], 1 << 20)
        return pa.concat_arrays(
            [hash_words_and_stems(some).distinct().to_arrow() for some in slices]
        )

    def evidence(category: str, share: float | None) -> Column:
        n_positive = F.sum(category)
        expected = count(category) * (share or 0.0)
        return when(
            n_positive > expected, _log_likelihood_ratio(n_positive, expected, ln)
        )

    shares = examples.agg(*map(avg, categories)).first()
    words = explode_outer(arrow_udf(word_sets, "array<bigint>")("text"))
    best = (
        examples.select(words.alias("_word"), *categories)
        .groupBy("_word")
        .agg(array_max(array(*map(evidence, categories, shares))).alias("_evidence"))
        .dropna()
        .orderBy(desc("_evidence"), "_word")
        .limit(max_words)
    )
    return best.toArrow()["_word"].to_numpy().view(np.uint64)


def _log_likelihood_ratio(observed, expected, log):
    """The log-likelihood ratio of a Poisson count, for arrays or for columns."""
    return observed * log(observed / expected) - observed + expected


def _build_presence_matrix(texts: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """For each text and each word of the vocabulary, whether the text uses it."""
    words = hash_words_and_stems(texts)
    columns = pc.index_in(words.values, pa.array(vocabulary)).fill_null(-1).to_numpy()
    present = np.zeros((len(texts), len(vocabulary)), bool)
    present[words.where(columns >= 0).owners, columns[columns >= 0]] = True
    return present


def _append_column(features: np.ndarray, column: np.ndarray) -> np.ndarray:
    return np.column_stack([features, column.astype(features.dtype)])
