"""Tests for dataset splitting, source mixing, sharding, tokenization and sequence packing."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from tests.support import (
    create_docs_df,
    simulate_large_data,
    assert_matches_sql,
    assert_same_rows,
    evaluate,
    collect_rows,
    fetch_sql_rows,
    stopping_at,
    write_tables,
    read_published_table,
)
from tests.tokens import EOS_TOKEN_ID, encode, reconstruct_token_streams, tokenizer
from threshmill.functions.tokens import get_default_vocabulary, token_ids
from threshmill.operators import sampling, token_shards
from threshmill.plans import (
    chat,
    chat_sql,
    datasets,
    datasets_sql,
    duplicates_sql,
    reports,
)
from threshmill.plans.sensitive_sql import fully_masked
from threshmill.session import END_TOKEN_KEY, VOCABULARY_KEY, settings
from threshmill.sources.outputs import OutputValidationError, Outputs


@pytest.fixture(params=["sample", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def patterned(tmp_path_factory):
    """Write a corpus whose document IDs are all multiples of 160."""
    sources = [*datasets.SOURCE_RATES, None]
    docs = [(160 * i, "text", "en", sources[i % 6]) for i in range(12_000)]
    return write_tables(tmp_path_factory.mktemp("patterned"), corpus_docs=docs)


def assert_split_by_weight(splits):
    for name, weight in sampling.SPLIT_WEIGHTS.items():
        tolerance = 5 * math.sqrt(len(splits) * weight * (1 - weight)) + 1
        assert abs(splits.count(name) - len(splits) * weight) <= tolerance


def test_splits_are_balanced_and_stable(spark, patterned, tmp_path):
    splits = dict(sorted(collect_rows(datasets.split_dataset(spark, patterned))))
    ordered_splits = list(splits.values())
    for subset in (
        ordered_splits,
        ordered_splits[:6000],
        ordered_splits[6000:],
        ordered_splits[::6],
    ):
        assert_split_by_weight(subset)
    subset_dir = write_tables(
        tmp_path, corpus_docs=[(160 * i, "changed") for i in range(99, 0, -1)]
    )
    assert set(collect_rows(datasets.split_dataset(spark, subset_dir))) <= set(
        splits.items()
    )


def test_clusters_stay_in_one_split(spark, sample, tmp_path):
    result_df = datasets.split_by_cluster(spark, sample, str(tmp_path))
    clusters_sql = (
        f"SELECT doc_id, cluster_id FROM ({duplicates_sql.DUPLICATE_CLUSTERS})"
    )
    assert_matches_sql(result_df.drop("split"), sample, clusters_sql)
    cluster_splits = {row[1:] for row in collect_rows(result_df)}
    assert len(cluster_splits) == len(dict(cluster_splits))
    assert_split_by_weight([split for _, split in cluster_splits])
    assert len(list(tmp_path.glob("documents/*/split=*"))) == 3


def test_source_mix_matches_sampling_rates_and_is_monotonic(spark, patterned):
    mixed_rows = collect_rows(datasets.mix_sources(spark, patterned))
    for source, rate in {**datasets.SOURCE_RATES, None: 1}.items():
        copy_counts = Counter(
            copy_no for _, copy_no, name in mixed_rows if name == source
        )
        assert all(
            copy_counts.pop(copy_no) == 2000 for copy_no in range(1, int(rate) + 1)
        )
        tolerance = 2.5 * math.sqrt(2000) + 1 if rate % 1 else 0
        assert (
            abs(copy_counts.pop(int(rate) + 1, 0) - 2000 * (rate % 1)) <= tolerance
            and not copy_counts
        )
    higher_rates = {
        source: rate + 0.6 for source, rate in datasets.SOURCE_RATES.items()
    }
    assert set(mixed_rows) < set(
        collect_rows(datasets.mix_sources(spark, patterned, higher_rates))
    )


def test_rejects_invalid_weights_and_rates(spark):
    with pytest.raises(ValueError):
        sampling.with_split(spark.range(1), "id", {"train": 0.5, "test": 0.4})
    with pytest.raises(ValueError):
        sampling.resample_by_rate(spark.range(1), "id", "id", {"a": -1})


def test_shards_are_balanced_for_patterned_ids(spark, patterned):
    sizes = [row[1] for row in collect_rows(datasets.write_shards(spark, patterned))]
    assert len(sizes) == 16 and all(
        abs(size - 750) <= 5 * math.sqrt(750) + 1 for size in sizes
    )


def test_shards_contain_each_row_once_after_crash(
    spark, awkward, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "shards"):
        datasets.write_shards(spark, awkward, str(tmp_path))
    report = collect_rows(
        datasets.write_shards(spark, awkward, str(tmp_path), n_shards=100)
    )
    stored_rows = collect_rows(read_published_table(spark, tmp_path / "shards"))
    assert_same_rows(
        [row[:-1] for row in stored_rows], fetch_sql_rows(awkward, "FROM corpus_docs")
    )
    expected = []
    for shard in range(100):
        doc_lengths = {
            row[0]: len(row[1] or "") for row in stored_rows if row[-1] == shard
        }
        expected.append(
            (
                shard,
                len(doc_lengths),
                sum(doc_lengths.values()),
                min(doc_lengths, default=None),
            )
        )
    assert_same_rows(report, expected)


def test_tokens_decode_to_original_text(spark, data):
    texts = dict(
        fetch_sql_rows(data, "SELECT doc_id, coalesce(text, '') FROM corpus_docs")
    )
    rows = collect_rows(datasets.tokenize_documents(spark, data))
    assert_same_rows(
        rows,
        [(doc_id, encode(text), len(encode(text))) for doc_id, text in texts.items()],
    )
    assert all(
        EOS_TOKEN_ID not in ids and tokenizer().decode(ids) == texts[doc_id]
        for doc_id, ids, _ in rows
    )


def test_session_config_overrides_vocabulary(spark, tmp_path):
    word_tokenizer = Tokenizer(WordLevel({"a": 0, "b": 1}, "a"))
    word_tokenizer.pre_tokenizer = Whitespace()
    word_tokenizer.save(f"{tmp_path}/words.json")
    data = write_tables(tmp_path, corpus_docs=[(0, "b a b")])
    with settings(spark, {VOCABULARY_KEY: tmp_path / "words.json", END_TOKEN_KEY: 2}):
        assert datasets.pack_sequences(spark, data).first().token_ids == [1, 0, 1, 2]


def test_per_word_encoding_matches_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [
        *"    \n\t\x1c\x85\xa0\u1680\u2003\u3000—aя語1!'🙂",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    default_vocabulary = get_default_vocabulary()
    for vocabulary in (
        default_vocabulary,
        replace(default_vocabulary, splits_at_words=False),
    ):
        actual = evaluate(spark, partial(token_ids, vocabulary=vocabulary), texts)
        assert actual == [encode(text) for text in texts]
    assert evaluate(
        spark, partial(token_ids, vocabulary=default_vocabulary), [None]
    ) == [[]]


@pytest.mark.parametrize(
    "tables, n_shards, length", [("sample", 32, 2048), ("awkward", 3, 16)]
)
def test_packing_matches_sequential_reference_per_shard(
    spark, request, tables, n_shards, length
):
    data = request.getfixturevalue(tables)
    streams, expected = defaultdict(list), []
    texts = fetch_sql_rows(
        data, "SELECT doc_id, text FROM corpus_docs WHERE text <> '' ORDER BY 1"
    )
    for doc_id, text in texts:
        streams[doc_id % n_shards] += [
            (doc_id, token) for token in [*encode(text), EOS_TOKEN_ID]
        ]
    for shard, stream in streams.items():
        for seq_no, start in enumerate(range(0, len(stream), length)):
            token_doc_ids, ids = map(list, zip(*stream[start : start + length]))
            doc_ids = sorted(set(token_doc_ids))
            doc_offsets = [token_doc_ids.index(doc_id) for doc_id in doc_ids]
            expected.append(
                (shard, seq_no, ids, doc_ids, doc_offsets, len(ids) < length)
            )
    with simulate_large_data(spark):
        assert_same_rows(
            datasets.pack_sequences(spark, data, n_shards, length), expected
        )


def test_token_index_locates_every_document_after_crash(
    spark, data, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "index"):
        datasets.build_token_shards(spark, data, str(tmp_path))
    streams_before_retry = reconstruct_token_streams(
        read_published_table(spark, tmp_path / "sequences")
    )
    index = sorted(
        collect_rows(datasets.build_token_shards(spark, data, str(tmp_path)))
    )
    streams = reconstruct_token_streams(
        read_published_table(spark, tmp_path / "sequences")
    )
    assert streams == streams_before_retry

    dedup_sql = (
        "SELECT min(doc_id), text FROM corpus_docs WHERE text <> '' GROUP BY text"
    )
    texts = dict(fetch_sql_rows(data, dedup_sql))
    assert [row[0] for row in index] == sorted(texts)
    next_offsets = Counter()
    for doc_id, split, shard, offset, n_tokens in index:
        assert offset == next_offsets[split, shard]
        assert streams[split, shard][offset : offset + n_tokens] == [
            *encode(texts[doc_id]),
            EOS_TOKEN_ID,
        ]
        next_offsets[split, shard] += n_tokens
    totals = [
        (*key, len(ids), math.ceil(len(ids) / 2048)) for key, ids in streams.items()
    ]
    assert_same_rows(
        read_published_table(spark, tmp_path / "totals").drop("n_docs"), totals
    )


def test_sequences_are_not_published_when_tokens_are_missing(
    spark, tmp_path, monkeypatch
):
    original_pack = token_shards.pack
    monkeypatch.setattr(
        token_shards, "pack", lambda *args: original_pack(*args).where("seq_no > 0")
    )
    docs_df = create_docs_df(spark, ["one two three"]).selectExpr(
        "*", "'train' AS split", "0 AS shard"
    )
    outputs = Outputs(spark, str(tmp_path))
    with pytest.raises(OutputValidationError):
        token_shards.write_token_shards(
            docs_df, outputs, get_default_vocabulary(), length=2
        )
    assert not outputs.table("sequences").exists()


def test_token_yield_report(spark, data):
    groups, seen = defaultdict(Counter), set()
    for _, text, lang, source, _ in fetch_sql_rows(
        data, "FROM documents ORDER BY doc_id"
    ):
        n_tokens = len(encode(text))
        groups[source, lang].update(
            docs=1, all=n_tokens, unique=0 if text in seen else n_tokens
        )
        seen.add(text)
    total_unique = sum(group["unique"] for group in groups.values())
    expected = [
        (*key, *group.values(), group["unique"] / total_unique)
        for key, group in groups.items()
    ]
    assert_same_rows(reports.token_yield_report(spark, data), expected)


def test_curation_is_idempotent(spark, awkward, tmp_path):
    for _ in range(2):
        audit_df = datasets.curate_corpus(spark, awkward, str(tmp_path))
    assert_matches_sql(audit_df, awkward, datasets_sql.CURATED_CORPUS)
    counts = Counter(row[1] for row in collect_rows(audit_df))
    assert len(counts) == 4
    assert_same_rows(read_published_table(spark, tmp_path / "counts"), counts.items())


def test_build_chat_dataset(spark, data, tmp_path):
    masked_dir = write_tables(
        tmp_path, chat_turns=fetch_sql_rows(data, fully_masked("chat_turns"))
    )
    rendered = {
        row[0]: row[1:]
        for row in fetch_sql_rows(masked_dir, chat_sql.RENDERED_CONVERSATIONS)
    }
    expected, retained_by_text = [], {}
    for conv_id, n_turns, *_, is_valid in sorted(
        fetch_sql_rows(data, chat_sql.CONVERSATION_FLAGS)
    ):
        messages, text = rendered[conv_id]
        if is_valid and text not in retained_by_text:
            retained_by_text[text] = (conv_id, messages)
            expected.append((conv_id, n_turns, "kept", text, len(encode(text))))
        else:
            expected.append(
                (conv_id, n_turns, "duplicate" if is_valid else "invalid", None, None)
            )
    for _ in range(2):
        assert_same_rows(
            chat.build_chat_dataset(spark, data, f"{tmp_path}/out"), expected
        )
    stored_df = read_published_table(spark, tmp_path / "out/conversations")
    assert_same_rows(stored_df.select("conv_id", "messages"), retained_by_text.values())
