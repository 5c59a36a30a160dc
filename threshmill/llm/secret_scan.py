"""Detect credentials in text by pattern matching and by decoding and parsing candidates.

Three regexes match assigned values, access key ids and long hexadecimal strings. In addition,
ASCII-armored blocks, JWTs, JWKs and base64 or hex strings are decoded, and reported only if their
structure confirms a secret. This detects keys that are unlabeled or wrapped in further layers of
encoding, without flagging public keys, certificates, checksums or images.

Scanning requires no shuffle. A linear-time regex search prefilters each Arrow batch, and only the
matching texts are converted to Python strings.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from threshmill.llm.key_formats import (
    from_base64,
    is_basic_auth_credentials,
    is_private_jwk,
    is_signed_jwt,
    detect_private_key_type,
)
from threshmill.llm.rows import sanitize_utf8

PATTERN_KINDS = ("assign", "access", "hex")

_MAX_DECODE_DEPTH = 3
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, confirmed: boolean>>"
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    confirmed: bool


class _Detector(NamedTuple):
    """A regex with one capture group, and a classifier for its matches.

    `judge` takes the captured text and the current decode depth, and returns a kind or None.
    If `pattern` could match most texts, `cue` gives a more selective regex for the prefilter.
    """

    pattern: str
    judge: Callable[[str, int], str | None]
    cue: str | None = None


def secret_spans(text: Column, with_names: bool = False) -> Column:
    """Return the secrets in a text as structs of ``kind``, ``start``, ``end`` and ``confirmed``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then in
    `PATTERN_KINDS` order, with kinds ``confirmed`` by parsing last. Spans of different kinds may
    overlap. Null or empty text has no spans, and invalid UTF-8 bytes are treated as U+FFFD.
    An assignment's span covers its value; with `with_names`, it starts at the name instead.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        fields = zip(_Span._fields, [pa.string(), pa.int64(), pa.int64(), pa.bool_()])
        return pa.array(_scan(texts, with_names), pa.list_(pa.struct(list(fields))))

    return arrow_udf(find_spans, _SPANS_SCHEMA)(sanitize_utf8(text))


def scan_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add the `secret_spans` of ``text`` as ``secrets``, replacing any column of that name.

    Rows are scanned independently, so null ids, duplicate rows and other columns pass through.
    Empty input produces empty output.
    """
    return docs.withColumn("secrets", secret_spans(col("text"), with_names))


def masked(text: Column, mask: str = "[SECRET]") -> Column:
    """Replace each contiguous range covered by `secret_spans` with one `mask`. Preserves nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan(texts)
        has_secrets = pa.array(map(bool, spans_by_row), pa.bool_())
        pairs = zip(texts.filter(has_secrets).to_pylist(), filter(None, spans_by_row))
        redacted = [
            mask.join(_iter_text_between_spans(text, spans)) for text, spans in pairs
        ]
        return pc.replace_with_mask(texts, has_secrets, pa.array(redacted, texts.type))

    return arrow_udf(redact, "string")(sanitize_utf8(text))


def _scan(texts: pa.Array, with_names: bool = False) -> list[list[_Span]]:
    spans_by_row: list[list[_Span]] = [[] for _ in range(len(texts))]
    for detector in _DETECTORS:
        is_candidate = pc.match_substring_regex(texts, detector.cue or detector.pattern)
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            spans_by_row[row].extend(
                _run_detector(detector, texts[row].as_py(), 0, with_names)
            )
    return [list(_sort_and_deduplicate_spans(spans)) for spans in spans_by_row]


def _sort_and_deduplicate_spans(spans: list[_Span]) -> Iterator[_Span]:
    """Sort by start, then detector, dropping confirmed spans inside an earlier confirmed span."""
    confirmed_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if not span.confirmed:
            yield span
        elif span.end > confirmed_end:
            confirmed_end = span.end
            yield span


def _run_detector(
    detector: _Detector, text: str, layers: int, with_names: bool = False
) -> Iterator[_Span]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        if kind := detector.judge(match[1], layers):
            group = 0 if with_names and kind == "assign" else 1
            yield _Span(kind, *match.span(group), kind not in PATTERN_KINDS)


def _iter_text_between_spans(text: str, spans: list[_Span]) -> Iterator[str]:
    yield text[: spans[0].start]
    max_end = spans[0].end
    for span in spans:
        if span.start > max_end:
            yield text[max_end : span.start]
        max_end = max(max_end, span.end)
    yield text[max_end:]


def _classify_armored_block(block: str, layers: int) -> str | None:
    """Classify a block, allowing escaped newlines and quoted or commented lines of source code."""
    body = re.sub(r"\\+[rn]", "\n", block.split("-----")[2])
    encoded = re.sub(r"(?m)^.*:.*$|[\s\"'\\#>*,]", "", body)
    # An OpenPGP block may end in a checksum.
    data = from_base64(re.sub("=[A-Za-z0-9+/]{4}$", "", encoded))
    if re.search("DEK-Info: [A-Z0-9-]+,[0-9A-F]{16}", body):
        return "encrypted_key" if len(data) >= 32 and len(data) % 8 == 0 else None
    return detect_private_key_type(data)


def _classify_jwt(token: str, layers: int) -> str | None:
    return "signed_token" if is_signed_jwt(token) else None


def _classify_jwk(members: str, layers: int) -> str | None:
    return "web_key" if is_private_jwk(members) else None


def _classify_basic_auth(encoded: str, layers: int) -> str | None:
    return "login" if is_basic_auth_credentials(from_base64(encoded)) else None


def _classify_base64(run: str, layers: int) -> str | None:
    return _classify_decoded_bytes(from_base64("".join(run.split())), layers)


def _classify_hex(run: str, layers: int) -> str | None:
    return None if len(run) % 2 else _classify_decoded_bytes(bytes.fromhex(run), layers)


def _classify_decoded_bytes(data: bytes, layers: int) -> str | None:
    """Return the private key type of `data`, or the kind of secret found by scanning it as text."""
    if kind := detect_private_key_type(data):
        return kind
    text = data.decode(errors="replace")
    if layers < _MAX_DECODE_DEPTH and "\N{REPLACEMENT CHARACTER}" not in text:
        for detector in reversed(_DETECTORS):
            for span in _run_detector(detector, text, layers + 1):
                if span.kind != "hex":
                    return f"encoded_{span.kind.removeprefix('encoded_')}"
    return None


def _make_min_length_classifier(
    min_length: int, kind: str
) -> Callable[[str, int], str | None]:
    return lambda value, layers: kind if len(value) >= min_length else None


# Each pattern must behave identically in Python's re and in RE2.
_DETECTORS = (
    _Detector(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _make_min_length_classifier(6, "assign"),
    ),
    _Detector("(AKIA[A-Z0-9]+)", _make_min_length_classifier(20, "access")),
    _Detector("([0-9a-f]{24,})", _make_min_length_classifier(24, "hex")),
    _Detector(
        "(-----BEGIN [A-Z0-9 ]+-----[^-]*(?:-[^-]+)*-----END [A-Z0-9 ]+-----)",
        _classify_armored_block,
    ),
    _Detector(r"\b(e[wy][\w-]{10,}(?:\.[\w-]+){0,2})", _classify_jwt),
    _Detector(r"(\{[^{}]*\})", _classify_jwk, cue='"kty"'),
    _Detector(r"\bBasic +([A-Za-z0-9+/]{8,}={0,2})", _classify_basic_auth),
    _Detector("([A-Za-z0-9+/_-]{24,}={0,2})", _classify_base64),
    _Detector(
        r"((?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2})", _classify_base64
    ),
    _Detector("([0-9A-Fa-f]{32,})", _classify_hex),
)
