"""Evaluate co-training and the classifier chain on held-out labels."""

import random

import numpy as np
import pytest

from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import simulate_large_data, assert_same_rows, collect_rows
from threshmill.llm.co_training import CoTraining
from threshmill.llm.logistic import (
    fit_logistic_regression,
    sample_labelled_rows,
    predict_out_of_fold,
    probability,
)
from threshmill.llm.queries import read_input
from threshmill.llm.toxicity import fit_classifier_chain, score_toxicity
from threshmill.operators.components import ConvergenceError

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
SCORERS = {"quality": CoTraining().score, "toxic": score_toxicity}


# Toxicity recall is lower because some texts labelled toxic have no abusive words left, or only
# words that are rare in the other labelled examples.
@pytest.mark.parametrize(("target", "recall"), [("quality", 0.97), ("toxic", 0.85)])
def test_held_out_recall_and_false_positive_rate(spark, large, target, recall):
    labels = read_input(spark, large, "labels")
    docs = read_input(spark, large, "documents", spread=True)
    scores = SCORERS[target](docs, labels.where("doc_id % 4 > 0"))
    predictions_df = scores.select("doc_id", scores[1].alias("decision"))
    held_out_df = labels.where("doc_id % 4 = 0").join(predictions_df, "doc_id")
    y_true, y_pred = np.array(
        collect_rows(held_out_df.select(target, "decision")), bool
    ).T
    assert y_pred[y_true].mean() > recall and y_pred[~y_true].mean() < 0.03


@pytest.mark.parametrize("target", SCORERS)
def test_scores_all_edge_case_rows(spark, target):
    label_rows = [
        (9000, 0, 1),
        (9006, 1, 0),
        (9006, 1, 0),
        (9008, 1, 1),
        (None, 0, 0),
        (9004, None, -1),
    ]
    with simulate_large_data(spark):
        docs = create_documents_df(spark, make_edge_case_rows())
        labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
        scores = collect_rows(SCORERS[target](docs, labels))
    assert_same_rows(
        [row[:1] for row in scores], [row[:1] for row in make_edge_case_rows()]
    )
    assert all(0 <= p <= 1 for row in scores for p in row[2:])
    assert len({row for row in scores if row[0] == 9006}) == 1


@pytest.mark.parametrize("ids", [[], [1]])
@pytest.mark.parametrize("target", SCORERS)
def test_no_documents_are_flagged_without_labels(spark, target, ids):
    docs = create_documents_df(spark, [(i, "some text") for i in ids])
    scores = collect_rows(
        SCORERS[target](docs, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert [row[:3] for row in scores] == [(i, target == "quality", 0.5) for i in ids]


def test_content_view_learns_unlabelled_vocabulary_from_metadata_view(spark):
    rng = random.Random(0)
    topics = [generate_text(seed, 6).split() for seed in range(24)]
    rows = [
        (
            i,
            " ".join(rng.choices(topics[i % (4 if i < 200 else 24)], k=40)),
            f"source {i % 2}",
        )
        for i in range(1400)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(200)], LABELS_SCHEMA)

    def compute_content_accuracy(n_exchanges: int) -> float:
        scores = CoTraining(["source"], [], n_exchanges=n_exchanges).score(docs, labels)
        return scores.where("round(content_score) = doc_id % 2").count() / len(rows)

    assert compute_content_accuracy(0) < 0.85 and compute_content_accuracy(1) > 0.99


def test_chained_classifier_uses_upstream_predictions(spark):
    # Synthetic toxic words, each too rare in the fine-grained labels to be learned from them alone.
    toxic_words = generate_text(0, 40).split()
    rows = [
        (
            i,
            f"{generate_text(i + 1, 8)} {toxic_words[i // 5 % 40] if i % 5 == 0 else ''}",
            int(i % 5 == 0),
        )
        for i in range(5000)
    ]
    rows = [(*row, row[2] if row[0] < 100 else None) for row in rows]
    train_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, coarse int, fine int"
    )
    chain = fit_classifier_chain(train_df, ["coarse", "fine"])
    test_df = create_documents_df(
        spark,
        [
            (1, f"{generate_text(-1, 5000)} {toxic_words[-1]}"),
            (2, generate_text(-2, 5000)),
        ],
    )
    scored_df = test_df.select("doc_id", chain.probabilities(test_df.text)["fine"])
    (_, toxic_score), (_, clean_score) = sorted(collect_rows(scored_df))
    assert toxic_score > 0.9 and clean_score < 0.1


def test_near_duplicate_examples_do_not_displace_predictive_words(spark):
    # Synthetic toxic words. A third of the training examples are near-duplicates of one text.
    rng = random.Random(0)
    toxic_words = generate_text(0, 10).split()
    base_text = generate_text(-1, 300)
    rows = [
        (i, f"{generate_text(i + 1, 8)} {toxic_words[i // 5 % 10] * (i % 5 == 0)}")
        for i in range(1000)
    ]
    rows += [
        (5 * i, f"{apply_random_edits(rng, base_text, 3)} {toxic_words[0]}")
        for i in range(200, 700)
    ]
    train_df = create_documents_df(spark, rows).selectExpr(
        "doc_id", "text", "int(doc_id % 5 = 0) AS rude"
    )
    test_df = create_documents_df(spark, [(1, toxic_words[7]), (2, base_text[:400])])
    toxic_score = fit_classifier_chain(train_df, ["rude"]).probabilities(test_df.text)[
        "rude"
    ]
    assert_same_rows(
        test_df.select("doc_id", toxic_score > 0.5), [(1, True), (2, False)]
    )


def test_sampling_respects_limit_and_uses_majority_label(spark):
    label_rows = [
        (1, 1, 0),
        (1, 0, 0),
        (2, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 7, 0),
        (9, 1, 0),
    ]
    docs = create_documents_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (3, None), (4, "d")]
    )
    docs = docs.select("doc_id", "text")
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    assert_same_rows(
        sample_labelled_rows(docs, labels, ["quality"], 5), [(2, "b", 1), (3, None, 0)]
    )
    assert sample_labelled_rows(docs, labels, ["quality"], 1).count() == 1


def test_fit_recovers_known_probabilities_or_raises_convergence_error():
    features = np.repeat([[0.0], [1.0]], 4000, axis=0)
    labels = np.tile([1, 0, 0, 0], 2000)
    labels[4000:] = 1 - labels[4000:]
    predicted = probability(
        fit_logistic_regression(features, labels, 0.01).margin(features[[0, -1]])
    )
    assert predicted == pytest.approx([0.25, 0.75], abs=1e-3)
    with pytest.raises(ConvergenceError):
        fit_logistic_regression(features, labels, 0.01, max_steps=1)


def test_out_of_fold_predictions_do_not_leak_labels():
    features, labels = np.eye(40), np.arange(40) % 2

    def fit(train_rows):
        return fit_logistic_regression(features[train_rows], labels[train_rows], 0.01)

    assert predict_out_of_fold(features, np.arange(40) // 10, fit) == pytest.approx(
        np.zeros(40), abs=1e-6
    )
