"""Tests for regex-based and structural secret detection. All keys and tokens are synthetic."""

import base64
import hashlib
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import create_documents_df, make_edge_case_rows, read_table_rows
from tests.support import assert_same_rows, evaluate
from threshmill.llm import queries
from threshmill.llm.key_formats import detect_private_key_type
from threshmill.llm.secret_scan import masked, scan_secrets, secret_spans


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data: bytes | str) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


def encode_pem(label: str, data: bytes, header: str = "") -> str:
    return f"-----BEGIN {label}-----\n{header}{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header: bytes, signature: bytes) -> str:
    parts = (header, b'{"sub":"nobody"}', signature)
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def make_pkcs12_keystore(bag_type: int) -> bytes:
    bag = encode_der(
        0x30,
        encode_der(6, bytes.fromhex(f"2a864886f70d010c0a01{bag_type:02x}")),
        encode_der(4, NOISE),
    )
    contents = encode_der(
        0x30,
        encode_der(6, bytes.fromhex("2a864886f70d010701")),
        encode_der(0xA0, encode_der(4, bag)),
    )
    return encode_der(0x30, integers(3), contents)


P = 2**127 - 1
Q = 2**521 - 1
NOISE = bytes(range(200, 232))
ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY_DER = encode_der(0x30, integers(0, P * Q, 65537, P + Q, P, Q, 3, 5, 7))
OPENPGP_PACKET_BODY = b"\x04time\x1b" + NOISE * 7
KEYS = {
    "rsa_key": RSA_KEY_DER,
    "dsa_key": encode_der(0x30, integers(0, 4 * P + 1, P, 2, 3, 5)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, NOISE),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "pkcs8_key": encode_der(
        0x30, integers(0), ALGORITHM_IDENTIFIER, encode_der(4, encode_der(4, NOISE))
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a\x03"), ALGORITHM_IDENTIFIER),
        encode_der(4, NOISE * 2),
    ),
    "pkcs12_key": make_pkcs12_keystore(2),
    "openpgp_key": b"\x95" + len(OPENPGP_PACKET_BODY).to_bytes(2) + OPENPGP_PACKET_BODY,
    "openssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_ssh_strings(
        encode_ssh_strings(b"ssh-ed25519", NOISE),
        b"samesame" + encode_ssh_strings(b"ssh-ed25519", NOISE, NOISE * 2),
    ),
}
SIGNED_JWT = make_jwt(b'{"alg":"HS256"}', NOISE)


def test_confirms_keys_and_tokens_across_encodings(spark):
    pem = encode_pem("RSA PRIVATE KEY", RSA_KEY_DER)
    encryption_header = (
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0011223344556677\n\n"
    )
    packets = (
        bytes([0xC5, 192, len(OPENPGP_PACKET_BODY) - 192])
        + OPENPGP_PACKET_BODY
        + b"\xcd\x06nobody"
    )
    pgp_block = encode_pem("PGP PRIVATE KEY BLOCK", packets, "Version: 1\n\n")
    secrets = [
        *((kind, encode_pem("PRIVATE KEY", key)) for kind, key in KEYS.items()),
        *(
            (kind, encode(key))
            for kind, key in KEYS.items()
            for encode in (b64, bytes.hex)
        ),
        ("rsa_key", pem.replace("\n", "\\n")),
        ("rsa_key", textwrap.fill(b64(RSA_KEY_DER), 76)),
        ("encrypted_key", encode_pem("RSA PRIVATE KEY", NOISE * 2, encryption_header)),
        ("openpgp_key", pgp_block.replace("\n-----END", "\n=abcd\n-----END")),
        ("web_key", f'{{"kty": "OKP", "crv": "Ed25519", "d": "{b64(NOISE)}"}}'),
        (
            "encoded_web_key",
            b64(f'{{"keys": [{{"kty": "oct", "k": "{b64(NOISE)}"}}]}}'),
        ),
        ("signed_token", SIGNED_JWT),
        ("encoded_rsa_key", b64(pem)),
        ("encoded_signed_token", b64(SIGNED_JWT).encode().hex().upper()),
        ("encoded_assign", b64("user=nobody&password=madeup123")),
    ]
    spans_per_text = evaluate(
        spark, secret_spans, [f"😀é {secret}." for _, secret in secrets]
    )
    for (kind, secret), spans in zip(secrets, spans_per_text):
        expected = {"kind": kind, "start": 3, "end": 3 + len(secret), "confirmed": True}
        assert [span for span in spans if span["confirmed"]] == [expected]


def test_does_not_confirm_false_positives(spark):
    texts = [
        encode_pem("RSA PRIVATE KEY", RSA_KEY_DER[:-1]),
        encode_pem("RSA PRIVATE KEY", RSA_KEY_DER + b"\0"),
        encode_pem(
            "RSA PRIVATE KEY",
            encode_der(0x30, integers(0, P * Q + 2, 3, 3, P, Q, 3, 5, 7)),
        ),
        encode_pem(
            "PUBLIC KEY",
            encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, b"\0" + NOISE)),
        ),
        "-----BEGIN PRIVATE KEY-----\nyour key here\n-----END PRIVATE KEY-----",
        encode_pem("PGP PUBLIC KEY BLOCK", b"\x99" + KEYS["openpgp_key"][1:]),
        encode_pem("PGP PRIVATE KEY BLOCK", KEYS["openpgp_key"] + b"\xcd\x07nobody"),
        b64(make_pkcs12_keystore(3)),
        f'{{"kty": "OKP", "x": "{b64(NOISE)}"}} {{"kty": "EC", "d": "yours"}} {{"kty": []}}',
        make_jwt(b'{"alg":"none"}', b""),
        make_jwt(b'{"alg":"HS256"}', NOISE[:20]),
        make_jwt(b'{"alg":["HS256"]}', NOISE),
        b64("an ordinary sentence that someone encoded"),
        NOISE.hex(),
        "Basic knowledge",
    ]
    spans_per_text = evaluate(spark, secret_spans, texts)
    assert not any(span["confirmed"] for spans in spans_per_text for span in spans)


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 300), st.binary(max_size=4))
def test_corrupted_keys_do_not_raise(key, offset, noise):
    assert detect_private_key_type(key[:offset] + noise + key[offset + 1 :]) in [
        None,
        *KEYS,
    ]
    assert detect_private_key_type(key[: offset % len(key)]) is None


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        None,
        "",
        "clean",
        f'é token = "{"ab12" * 8}" and {SIGNED_JWT}',
        f"Basic {b64('me:word')}",
    ]
    expected = [
        None,
        "",
        "clean",
        'é token = "[SECRET]" and [SECRET]',
        "Basic [SECRET]",
    ]
    assert evaluate(spark, masked, texts) == expected
    assert evaluate(spark, masked, expected) == expected


def expected_regex_findings(doc_id: int | None, text: str | None) -> tuple:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
        0,
    )


def test_regex_findings_on_sample_and_edge_case_rows(spark, sample, tmp_path):
    texts = [
        "token=token=abcdefgh",
        "PassWD':'12345 apikey :  123456",
        "to\u212aen=abcdefgh",
    ]
    texts += [
        f"😀 secret=AKIA{'7' * 30} AKIA{'B' * 15} AKIA{'B' * 16}",
        f"{'a' * 23} {'b' * 24}",
    ]
    rows = [
        *read_table_rows(sample, "documents", "doc_id", "text"),
        *enumerate(texts),
        *make_edge_case_rows(),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert_same_rows(findings_df, [expected_regex_findings(*row) for row in rows])


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    rows = [(1, f'😀 Token = "{"ab12" * 6}" passwd=short')]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:35,hex:11:35"
    expected = (1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), [expected])


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_overwrites_existing_secrets_column(spark, rows):
    docs_df = create_documents_df(spark, rows).withColumnRenamed("source", "secrets")
    assert_same_rows(scan_secrets(docs_df).select("secrets"), [([],)] * len(rows))
