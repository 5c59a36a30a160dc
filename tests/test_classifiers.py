"""Tests for the classifiers, evaluated on held-out documents."""

from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from tests.support import (
    create_docs_df,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
    write_tables,
    read_published_table,
)
from threshmill.operators import classifier
from threshmill.operators.components import ConvergenceError
from threshmill.plans import backfills, scoring


def area_under_roc(rows):
    negatives = sorted(score for label, score in rows if label == 0)
    positives = [score for label, score in rows if label == 1]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    return u_statistic / (len(positives) * len(negatives))


@pytest.mark.parametrize(
    "job, target",
    [(scoring.classify_quality, "quality"), (scoring.classify_toxicity, "toxic")],
)
def test_held_out_auc(spark, large, tmp_path, job, target):
    rows = collect_rows(job(spark, large, str(tmp_path)))
    labels_sql = f"""
        SELECT doc_id, (nullif(avg({target}) FILTER ({target} IN (0, 1)), 0.5) > 0.5)::INT
        FROM corpus_docs LEFT JOIN (SELECT DISTINCT * FROM doc_ratings) USING (doc_id)
        GROUP BY doc_id"""
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(large, labels_sql))

    texts = dict(
        fetch_sql_rows(large, "SELECT doc_id, coalesce(text, '') FROM corpus_docs")
    )
    split_by_text, score_by_text = {}, {}
    for doc_id, label, split, probability in rows:
        assert (
            0
            <= probability
            == score_by_text.setdefault(texts[doc_id], probability)
            <= 1
        )
        if label is None:
            assert split == "unlabelled"
        else:
            assert split == split_by_text.setdefault(texts[doc_id], split)
    assert 0.15 < list(split_by_text.values()).count("test") / len(split_by_text) < 0.25

    auc = area_under_roc([(label, p) for _, label, split, p in rows if split == "test"])
    assert auc > 0.9
    reported_auc = (
        read_published_table(spark, tmp_path / "held_out").first().area_under_roc
    )
    assert reported_auc == pytest.approx(auc, abs=0.005)


def test_held_out_ratings_do_not_leak_into_training(spark, sample, tmp_path):
    before = collect_rows(scoring.classify_quality(spark, sample))
    held_out_ids = {doc_id for doc_id, _, split, _ in before if split == "test"}
    ratings = [
        rating
        for rating in fetch_sql_rows(sample, "FROM doc_ratings")
        if rating[0] not in held_out_ids
    ]
    docs = fetch_sql_rows(sample, "FROM corpus_docs")
    data_dir = write_tables(tmp_path, corpus_docs=docs, doc_ratings=ratings)
    after = {
        row[0]: row[3]
        for row in collect_rows(scoring.classify_quality(spark, data_dir))
    }
    assert after == pytest.approx({row[0]: row[3] for row in before}, abs=1e-6)


def test_probability_defaults_to_half_without_ratings(spark, tmp_path):
    data_dir = write_tables(tmp_path, corpus_docs=[(1, "some text"), (2, None)])
    expected = [(doc_id, None, "unlabelled", 0.5) for doc_id in (1, 2)]
    assert_same_rows(
        scoring.classify_toxicity(spark, data_dir, f"{tmp_path}/out"), expected
    )
    assert_same_rows(
        read_published_table(spark, tmp_path / "out/held_out"), [(0, 0, None)]
    )


def test_fit_raises_when_not_converged(spark):
    docs_df = create_docs_df(
        spark, [f"{'good' if i % 2 else 'bad'} {'word ' * i}" for i in range(40)]
    )
    training_df = classifier.with_features(
        docs_df.selectExpr("int(doc_id % 2) AS label", "text")
    )
    with pytest.raises(ConvergenceError):
        classifier.fit(training_df, max_passes=2)


def test_threshold_report(spark, large):
    report = sorted(collect_rows(scoring.classifier_threshold_report(spark, large)))
    thresholds, n_positive, n_negative, true_positives, false_positives, accuracy = map(
        list, zip(*report)
    )
    label_counts_sql = "SELECT quality, count(*) FROM labels SEMI JOIN documents USING (doc_id) GROUP BY 1"
    label_counts = dict(fetch_sql_rows(large, label_counts_sql))
    assert thresholds == list(range(0, 100, 10))
    assert {*n_positive, true_positives[0]} == {label_counts[1]} and {
        *n_negative,
        false_positives[0],
    } == {label_counts[0]}
    assert all(
        counts == sorted(counts, reverse=True)
        for counts in (true_positives, false_positives)
    )
    assert accuracy[0] == 0.5 and max(accuracy) > 0.85


def test_streaming_scores_match_batch_scores(spark, awkward, tmp_path):
    texts = dict(fetch_sql_rows(awkward, "SELECT doc_id, text FROM corpus_docs"))
    batch_scores = {
        texts[row[0]]: row[3]
        for row in collect_rows(scoring.classify_quality(spark, awkward))
    }
    upserts_sql = "SELECT change_id, text FROM doc_changes WHERE op = 'upsert' AND doc_id IS NOT NULL"
    upserted_texts = dict(fetch_sql_rows(awkward, upserts_sql))

    stream_rows = collect_rows(
        backfills.stream_score_documents(spark, awkward, str(tmp_path))
    )
    assert sorted(row[0] for row in stream_rows) == sorted(upserted_texts)
    stream_scores = {
        change_id: p
        for change_id, _, p in stream_rows
        if upserted_texts[change_id] in batch_scores
    }
    assert stream_scores and stream_scores == pytest.approx(
        {
            change_id: batch_scores[upserted_texts[change_id]]
            for change_id in stream_scores
        },
        abs=1e-6,
    )
    assert_same_rows(
        backfills.stream_score_documents(spark, awkward, str(tmp_path)), stream_rows
    )
    assert len(list(tmp_path.glob("model/model-*"))) == 1


def test_saved_models_match_batch_jobs_without_training_tables(spark, sample, tmp_path):
    models_dir = f"{tmp_path}/models"
    first_run_rows = collect_rows(
        scoring.annotate_with_saved_models(spark, sample, models_dir=models_dir)
    )
    upserts_sql = (
        "SELECT DISTINCT change_id, doc_id FROM doc_changes WHERE op = 'upsert'"
    )
    assert_same_rows(
        [row[:2] for row in first_run_rows],
        fetch_sql_rows(sample, f"{upserts_sql} AND doc_id NOTNULL"),
    )

    docs = fetch_sql_rows(sample, "SELECT doc_id, text FROM corpus_docs")
    changes = [
        (doc_id, 7, "upsert", datetime(2025, 1, 1), text, "xx") for doc_id, text in docs
    ]
    changes_only_dir = write_tables(tmp_path, doc_changes=changes + changes[:5])
    annotated_df = scoring.annotate_with_saved_models(
        spark, changes_only_dir, models_dir=models_dir
    )
    annotated_df = annotated_df.drop("doc_id").withColumnRenamed("change_id", "doc_id")
    languages_df = scoring.identify_language(spark, sample)
    assert_same_rows(
        annotated_df.select(languages_df.columns[:3]), languages_df.drop("agrees")
    )
    matching_lang_df = languages_df.where("agrees").select("doc_id")
    expected = scoring.score_perplexity(spark, sample).join(matching_lang_df, "doc_id")
    columns = ["doc_id", "perplexity"]
    assert_same_rows(
        annotated_df.join(matching_lang_df, "doc_id").select(columns),
        expected.select(columns),
    )
    toxicity_df = scoring.classify_toxicity(spark, sample).select(
        "doc_id", "probability"
    )
    expected = pytest.approx(dict(collect_rows(toxicity_df)), abs=1e-4)
    assert dict(collect_rows(annotated_df.select("doc_id", "p_toxic"))) == expected
