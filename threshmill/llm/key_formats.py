"""Detect private keys and signed tokens by validating their structure."""

import base64
import json
import re

_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 12
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OIDs of the plain and encrypted key bags in a PKCS #12 keystore (RFC 7292).
_PKCS12_KEY_BAG_OIDS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)
# OpenPGP secret-key packet header bytes and public-key algorithm IDs (RFC 9580).
_OPENPGP_SECRET_KEY_TAGS = (b"\x94", b"\x95", b"\x96", b"\xc5")
_OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)
# The member holding the private key material for each JSON Web Key type (RFC 7518, RFC 8037).
_JWK_PRIVATE_MEMBERS = {"RSA": "d", "EC": "d", "OKP": "d", "oct": "k"}
# Valid signature lengths in bytes for each signing algorithm (RFC 7518, RFC 8037).
_JWT_SIGNATURE_LENGTHS = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **{
        f"{family}S{bits}": range(128, 2049)
        for family in "RP"
        for bits in (256, 384, 512)
    },
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, padded or not. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)
    except ValueError:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of `data` is a private key, else None (including public keys)."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data)
        return (
            _detect_openpgp_key_type(data)
            if data.startswith(_OPENPGP_SECRET_KEY_TAGS)
            else _detect_der_key_type(data)
        )
    except ValueError:
        return None


def is_signed_jwt(token: str) -> bool:
    """Check that a JWT has a header, claims, and a signature of valid length for its algorithm."""
    try:
        header, claims, signature = map(from_base64, token.split("."))
        valid_lengths = _JWT_SIGNATURE_LENGTHS[json.loads(header)["alg"]]
        return isinstance(json.loads(claims), dict) and len(signature) in valid_lengths
    except (ValueError, KeyError, TypeError, RecursionError):
        return False


def is_private_jwk(text: str) -> bool:
    """Check that a JSON Web Key contains at least 128 bits of private key material."""
    try:
        jwk = json.loads(text)
        key_material = jwk[_JWK_PRIVATE_MEMBERS[jwk["kty"]]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return isinstance(key_material, str) and len(from_base64(key_material)) >= 16


def is_basic_auth_credentials(data: bytes) -> bool:
    """Check that `data` has the ``username:password`` format of HTTP Basic authentication."""
    return re.fullmatch(rb"[!-9;-~]+:[ -~]+", data) is not None


def _detect_der_key_type(data: bytes) -> str | None:
    [(tag, fields)] = _parse_der(data)
    if tag != _SEQUENCE:
        return None
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        # A digest has the same top-level structure, but only an encrypted key has parameters.
        has_parameters = [tag for tag, _ in values[0]] == [_OBJECT_ID, _SEQUENCE]
        return "encrypted_key" if has_parameters and len(values[1]) >= 32 else None
    if fields[:1] == [(_INTEGER, b"\3")] and tags[1:2] == [_SEQUENCE]:
        # A keystore containing only certificates is not a secret.
        return (
            "pkcs12_key" if any(oid in data for oid in _PKCS12_KEY_BAG_OIDS) else None
        )
    if fields[:1] not in ([(_INTEGER, b"\0")], [(_INTEGER, b"\1")]):
        return None
    if tags[:9] == [_INTEGER] * 9:
        modulus, _, _, p, q = map(int.from_bytes, values[1:6])
        return "rsa_key" if min(p, q) > 1 and modulus % (p * q) == 0 else None
    if tags == [_INTEGER] * 6:
        p, q = map(int.from_bytes, values[1:3])
        return "dsa_key" if p > q > 1 and p % q == 1 else None
    if tags[1:2] == [_OCTETS]:
        return "ec_key" if 20 <= len(values[1]) <= 72 else None
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and values[1]
        and values[1][0][0] == _OBJECT_ID
    ):
        return "pkcs8_key" if len(_parse_der(values[2])) == 1 else None
    return None


def _parse_der(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse DER into nested (tag, value) pairs. Raise `ValueError` on inconsistent lengths."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            offset, length = offset + length - 0x80, int.from_bytes(
                data[offset : offset + length - 0x80]
            )
        if offset + length > len(data) or depth > _MAX_DER_DEPTH:
            raise ValueError("A value does not fit into the one around it.")
        value = data[offset : offset + length]
        elements.append(
            (tag, _parse_der(value, depth + 1) if tag & _DER_CONSTRUCTED_BIT else value)
        )
        offset += length
    return elements


def _detect_openpgp_key_type(data: bytes) -> str | None:
    """Validate the key packet, which starts with a version, 4-byte timestamp and algorithm ID."""
    packet = _parse_openpgp_packets(data)[0]
    is_key = (
        len(packet) >= 64
        and packet[0] in (4, 5, 6)
        and packet[5] in _OPENPGP_ALGORITHMS
    )
    return "openpgp_key" if is_key else None


def _parse_openpgp_packets(data: bytes) -> list[bytes]:
    """Return old- and new-format packet bodies. Raise `ValueError` on inconsistent lengths."""
    bodies, offset = [], 0
    while offset < len(data):
        header, first_octet, second_octet = data[offset : offset + 3]
        if not header & 0x40:
            body_start = offset + 1 + (1 << header % 4)
            length = int.from_bytes(data[offset + 1 : body_start])
        elif first_octet < 192:
            body_start, length = offset + 2, first_octet
        elif first_octet < 224:
            body_start = offset + 3
            length = (first_octet - 192) * 256 + second_octet + 192
        else:
            body_start = offset + 6
            length = int.from_bytes(data[offset + 2 : offset + 6])
        offset = body_start + length
        if not header & 0x80 or offset > len(data):
            raise ValueError(
                "A packet is cut off, or does not start where the last one ends."
            )
        bodies.append(data[body_start:offset])
    return bodies


def _detect_openssh_key_type(data: bytes) -> str | None:
    (cipher, _, _), remainder = _parse_ssh_strings(data[len(_OPENSSH_MAGIC) :], 3)
    (public_key, private_section), _ = _parse_ssh_strings(remainder[4:], 2)
    algorithm, _ = _parse_ssh_strings(public_key, 1)
    if cipher == b"none":
        # An unencrypted private section starts with two equal check integers, then the algorithm.
        if (
            private_section[:4] != private_section[4:8]
            or _parse_ssh_strings(private_section[8:], 1)[0] != algorithm
        ):
            return None
    return (
        "openssh_key"
        if int.from_bytes(remainder[:4]) == 1 and len(private_section) >= 32
        else None
    )


def _parse_ssh_strings(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    """Return the first `count` length-prefixed strings and the remaining bytes."""
    strings = []
    for _ in range(count):
        end = 4 + int.from_bytes(data[:4])
        if end > len(data):
            raise ValueError("A string is cut off.")
        strings.append(data[4:end])
        data = data[end:]
    return strings, data
