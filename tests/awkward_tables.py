"""Small edge-case tables with ties, nulls, extreme values and hot keys (a third of the rows).

All texts, addresses, numbers, credentials and chat turns are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.support import generate_random_words

# Daylight saving time starts in Los Angeles on this night (02:00 jumps to 03:00).
START = datetime(2025, 3, 8, 22)
NAN, INF = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "a\r\nb\rc\n\x00\x1c\x85 d  e\t\x0b\x0cf ​ é é 🙂 \n  g  ",
    "same\nsame\n\n\n \n \nSame\nsame\r\nsame",
    "𝒜𝒜 𝒜𝒜 ｚ ｚ 日本語のテキスト",
    "x" * 3000,
    "<|endoftext|> stays text",
    "mail a.b+c@host.example.org,x@y.zz1@w.example and 5(555) 010-0199 or +1 555-010-0123",
    "4111 1111-1111 1111, 4111111111111112 0000, 10.0.0.255. 1.2.3.4.5 256.1.1.1 v010.1.1.1",
    'my_TOKEN\' : "abcdefghijklmnop0" password=short api_key=me+0123456789abcdef@host.example',
    "submit license; MIT\n License; (Apache  licensed) cc by-nc-sa. All rights reserved",
]


def build(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(seed)
    texts, passages = _texts(rng)
    ids = rng.sample(range(-50, 400), len(texts) - 2) + [-(2**63), 2**63 - 1]
    langs = ["en", "en", "de", "fr", "EN", "", None]
    sources = ["open_web", "textbooks", "", None]
    docs = [
        (i, text, rng.choice(langs), rng.choice(sources)) for i, text in zip(ids, texts)
    ]
    votes = [1, 1, 1, 0, -1, None]
    ratings = [
        (rng.choice([*ids, 999]), rng.choice("ab"), *rng.choices(votes, k=2))
        for _ in ids
    ]
    events = _generate_events(rng, ids)
    return {
        "corpus_docs": docs,
        "documents": [
            (*doc, rng.choice([len(doc[1] or "")] * 3 + [7, None])) for doc in docs
        ],
        "doc_changes": _generate_changes(rng, ids, texts, sources),
        "doc_ratings": _add_duplicates_and_shuffle(rng, ratings),
        "labels": [(i, rng.choice(votes), 0) for i in ids[::2]],
        "eval_passages": [(i, "suite", text) for i, text in enumerate(passages)],
        "benchmark": list(enumerate(passages)),
        "doc_vectors": list(zip(ids, _vectors(rng, 60))),
        "probe_vectors": list(enumerate(_vectors(rng, 6))),
        "crawl_pages": _generate_pages(rng, texts),
        "blocked_hosts": [
            (" BAD.example. ",),
            ("x.bad.example",),
            ("b.a.example",),
            (".",),
            (),
        ],
        "chat_turns": _generate_chat_turns(rng),
        "reader_events": events,
        "events": [(row[0], row[1], row[3], row[4], row[6]) for row in events],
        **_generate_sales_tables(rng),
    }


def _add_duplicates_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return START + timedelta(
        minutes=15 * rng.randrange(48), microseconds=rng.choice([0, 0, 0, 1])
    )


def _join_into_lines(words: list[str]) -> str:
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))


def _replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edits = dict(
        zip(rng.sample(range(len(words)), n_edits), generate_random_words(rng, n_edits))
    )
    return [edits.get(i, word) for i, word in enumerate(words)]


def _texts(rng: random.Random) -> tuple[list, list]:
    base_words, template, eval_words = (
        generate_random_words(rng, count) for count in (200, 70, 40)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *[_join_into_lines(generate_random_words(rng, 60))] * 45,
        *(_join_into_lines(base_words[i : i + 70]) for i in range(0, 130, 9)),
        *(
            _join_into_lines(_replace_random_words(rng, template, rng.randint(1, 3)))
            for _ in range(25)
        ),
        *(
            _join_into_lines(generate_random_words(rng, 70)) + "\n" + (text or "")
            for text in EDGE_CASE_TEXTS
        ),
        *(
            _join_into_lines(generate_random_words(rng, 50) + eval_words[:count])
            for count in (12, 13, 40)
        ),
        _join_into_lines(template).upper(),
        _join_into_lines(
            base_words[:50] + base_words[100:150] + ["gap"] + base_words[:55]
        ),
        _join_into_lines(base_words[:11]),
        _join_into_lines(base_words[:14]),
    ]
    passages = [
        None,
        "",
        "too short",
        " ".join(eval_words),
        " ".join(eval_words),
        _join_into_lines(eval_words[:14] * 3),
    ]
    return rng.sample(texts, len(texts)), passages


def _generate_changes(
    rng: random.Random, ids: list[int], texts: list, sources: list
) -> list[tuple]:
    rows = []
    for change_id in range(70):
        text = rng.choice(texts)
        text = text and rng.choice([text, f"{text} with a new ending"])
        doc_id = rng.choice(
            [ids[0], ids[0], *rng.sample(ids, 3), 500 + change_id % 9, None]
        )
        op = rng.choice(["upsert"] * 5 + ["delete", "delete", "UPSERT", None])
        rows.append(
            (
                change_id * 3,
                doc_id,
                op,
                _random_timestamp(rng),
                text,
                "en",
                rng.choice(sources),
            )
        )
    return _add_duplicates_and_shuffle(rng, rows)


def _generate_events(rng: random.Random, ids: list[int]) -> list[tuple]:
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    delays = [
        0 * hour,
        0 * hour,
        hour / 4,
        hour / 2,
        hour,
        hour + microsecond,
        50 * hour,
        -30 * hour,
    ]
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59)
    rows = [
        (-2, pre_epoch_ts, pre_epoch_ts, 2, "click", ids[0], 1.0, None),
        (-1, pre_epoch_ts, START, 1, "view", ids[0], 1.0, None),
    ]
    for event_id in range(400):
        ts = _random_timestamp(rng)
        rows.append(
            (
                event_id,
                rng.choice([ts] * 15 + [None]),
                ts + rng.choice(delays),
                rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None]),
                rng.choice(
                    ["view", "view", "purchase", "purchase", "click", "View", None]
                ),
                rng.choice([ids[0], rng.choice(ids), 503, 999, None]),
                rng.choice([1.5, 2.25, -0.5, None, NAN, INF, -INF]),
                rng.choice(['{"k": 1}', "", None]),
            )
        )
    return _add_duplicates_and_shuffle(rng, rows)


def _generate_pages(rng: random.Random, texts: list) -> list[tuple]:
    hosts = ["hot.example"] * 5 + [
        "u:p@HOT.example..:443",
        "a.example:80",
        "c.b.a.example",
    ]
    hosts += [
        "x.bad.example",
        "notbad.example",
        ".dot.example",
        "a_b.example",
        "a.example:",
    ]
    url_suffixes = ["", "?", "/a b", "/é", "?a=1&b=2&a=1&refer=1"]
    url_suffixes += ["/?b=2&a=1&&a=1&UTM_x=1&ref&refer=1#f?x"]
    rows = []
    for page_id in range(90):
        suffix = rng.choice([rng.choice(url_suffixes), f"/{rng.randrange(30)}"])
        url = (
            rng.choice(["https://"] * 6 + [" HTTP://", "ftp://"])
            + rng.choice(hosts)
            + suffix
        )
        text = rng.choice(
            [rng.choice(texts), _join_into_lines(generate_random_words(rng, 60))]
        )
        html = (
            text
            and f"<nav>menu</nav><div>Stock line</div><p>{text}</p><div>Stock line</div>"
        )
        status = rng.choice([200] * 7 + [404, None])
        rows.append(
            (page_id, url, START + timedelta(hours=rng.randrange(3)), status, html)
        )
    return rows


def _generate_chat_turns(rng: random.Random) -> list[tuple]:
    role_by_code = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "U": "User",
        "-": None,
    }
    role_patterns = [
        "ua",
        "ua",
        "sua",
        "s",
        "u",
        "su",
        "a",
        "uaa",
        "uua",
        "uas",
        "Ua",
        "u-",
        "ssua",
    ]
    role_patterns += ["u.a", ".ua", "ua..ua", "ua" * 20, "ua" * 9 + "aua", "suauau"]
    turns = [
        (
            conv_id,
            turn,
            role_by_code[code],
            EDGE_CASE_TEXTS[turn % len(EDGE_CASE_TEXTS)],
        )
        for conv_id, pattern in enumerate(role_patterns)
        for turn, code in enumerate(pattern)
        if code != "."
    ]
    turns += [(50, -1, "user", "before"), (50, 2**63 - 1, "assistant", "after")]
    turns += [
        (51, 0, "tool", "replaced"),
        (51, 0, "user", None),
        (51, 1, "assistant", "fine"),
    ]
    return _add_duplicates_and_shuffle(
        rng, [(i, *turn, _random_timestamp(rng)) for i, turn in enumerate(turns)]
    )


def _vectors(rng: random.Random, count: int) -> list:
    valid = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(count)]
    invalid = [
        None,
        [],
        [1.0] * 63,
        [0.0] * 64,
        *([1.0] * 63 + [x] for x in (None, NAN, INF, -INF)),
    ]
    vectors = valid + invalid + [valid[0]] * (count // 2) + [[2 * x for x in valid[1]]]
    return rng.sample(vectors, len(vectors))


def _generate_sales_tables(rng: random.Random) -> dict[str, list[tuple]]:
    dates = [datetime(1995, 12, 31, 23, 30), datetime(1996, 1, 1), None]
    prices = [10.0, 99.5, 7.25, None, NAN]
    discounts = [0.0, 0.1, 0.05, None, INF]
    return {
        "region": [(0, "NORTH"), (1, "SOUTH")],
        "nation": [(0, "A", 0), (1, "B", 0), (2, "C", 1), (3, "LOST", 9)],
        "customer": [(i, rng.choice([0, 1, 2, 3, None])) for i in range(12)],
        "orders": [
            (i, rng.choice([0, rng.randrange(14), None]), rng.choice(dates))
            for i in range(40)
        ],
        "lineitem": [
            (
                rng.choice([0, *rng.sample(range(44), 2)]),
                rng.choice(prices),
                rng.choice(discounts),
            )
            for _ in range(400)
        ],
    }
