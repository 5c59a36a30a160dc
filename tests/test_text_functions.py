"""Tests for column functions, using worked examples and random strings.

All addresses, numbers and credentials are synthetic.
"""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import lower

from tests.restatements import REFERENCE_QUERIES
from tests.support import assert_matches_sql, evaluate, write_tables
from threshmill.functions.batches import lowercase_texts
from threshmill.functions.sensitive import license_tags, mask_sensitive
from threshmill.functions.text import normalize, padded_trigrams, top_ngram, words
from threshmill.functions.urls import canonical_url, parent_domains
from threshmill.plans import sensitive, text, web

EXAMPLES = {
    normalize: {
        " a \r\n\r b\t　\x00 c​ \n": "a\n\nb c​\n",
        "\r\x00\n": "\n\n",
        "a\x85 b": "a b",
        None: None,
    },
    mask_sensitive: {
        "a@b.example1x@c.example.": "[EMAIL][EMAIL].",
        "+1 (555) 010-0199, 555-010-01999": "[PHONE], 555-010-01999",
        "4111-1111 11111111 or 0000 4111 1111 1111 1111": "[CARD] or 0000 4111 1111 1111 1111",
        "192.0.2.1. 192.0.2.256 1.192.0.2.1": "[IP]. 192.0.2.256 1.192.0.2.1",
        "X_Token = '4111111111111111' secret: tooshort": "X_Token = '[SECRET]' secret: tooshort",
        None: None,
    },
    canonical_url: {
        " HTTP://me@A.Example.:80?b&Utm_x=1&a=%20&REF#top ": "http://a.example/?a=%20&b",
        "https://a.example:80/P?refer=1&": "https://a.example:80/P?refer=1",
        "https://a.example/x@y?": "https://a.example/x@y",
        "https://a.example\n": None,
        "https://[::1]/": None,
        "//a.example": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_function_matches_examples_and_is_idempotent(spark, function):
    expected = list(EXAMPLES[function].values())
    assert evaluate(spark, function, EXAMPLES[function]) == expected
    assert evaluate(spark, function, expected) == expected


def test_words_use_unicode_lowercasing_and_ascii_whitespace(spark):
    texts = ["ΟΔΟΣ\x0bİ A\xa0B"]
    assert evaluate(spark, lambda t: words(lower(t)), texts) == [
        ["οδος", "i̇", "a\xa0b"]
    ]
    assert evaluate(spark, lower, texts) == lowercase_texts(pa.array(texts))


def test_trigrams_count_code_points(spark):
    assert evaluate(spark, padded_trigrams, ["a𝒜b"]) == [["_a𝒜", "a𝒜b", "𝒜b_"]]


def test_top_ngram_supports_arbitrary_length(spark):
    actual = evaluate(spark, lambda t: top_ngram(words(t), 3), ["b a b a b a", "a b"])
    assert actual == [{"gram": "a b a", "share": 0.5}, None]


def test_parent_domains(spark):
    assert evaluate(spark, parent_domains, ["a.b.c"]) == [["c", "b.c", "a.b.c"]]


def test_license_tags(spark):
    texts = ["submit license", "1MIT\r\nLicensed, all rights  reserved", None]
    assert evaluate(spark, license_tags, texts) == [[], ["mit", "reserved"], []]


def test_masking_long_unbroken_strings_takes_linear_time(spark):
    adversarial_texts = [
        unit * 300_000 for unit in ("a", "1", "a@", "a.", " ", "token", "token=")
    ]
    adversarial_texts += ["a" * 300_000 + "@", "a@" + "1." * 300_000 + "1"]
    start = time.monotonic()
    assert evaluate(spark, mask_sensitive, adversarial_texts) == adversarial_texts
    assert time.monotonic() - start < 30


@pytest.fixture(scope="module")
def scrambled(tmp_path_factory):
    """Fuzz data built from random sequences of fragments that exercise the regex patterns."""
    rng = random.Random(0)
    fragments = [
        *" \n\r\t\x0b\0\xa0 .-@(+1aZé🙂=:'",
        "  ",
        "ab",
        "25",
        "+1 ",
        "(555) ",
        "555-",
    ]
    fragments += [
        "010-0199",
        "4111",
        " 1111",
        "111111111111",
        "1.2.3.4",
        "a@b.cd",
        "token=",
        "mit",
    ]
    url_parts = [*"/?#&=@:. aB1é", ":80", ":443", "ref", "UTM_", "a.example"]
    docs = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25))), "en")
        for i in range(20_000)
    ]
    pages = [
        (
            i,
            rng.choice(["http://", "hTTps://a"])
            + "".join(rng.choices(url_parts, k=i % 9)),
        )
        for i in range(20_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("scrambled"), corpus_docs=docs, crawl_pages=pages
    )


@pytest.mark.parametrize(
    "job",
    [
        text.normalize_text,
        text.text_stats,
        text.repetition_stats,
        text.dedup_lines_within,
        text.remove_common_lines,
        sensitive.redact_pii,
        sensitive.redact_secrets,
        web.normalize_urls,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_random_strings(spark, scrambled, job):
    assert_matches_sql(job(spark, scrambled), scrambled, REFERENCE_QUERIES[job])
