"""Detect private keys and JSON Web Tokens by their structure, avoiding false positives on other encoded data."""

import base64
import json
from typing import NamedTuple

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CURVE, _PUBLIC_POINT = 0xA0, 0xA1
_DER_CONSTRUCTED_BIT = 0x20
_MAX_DER_DEPTH = 16

# OID prefixes for password-based encryption (PKCS #5 and #12), and the OID for plain PKCS #7 data.
_PASSWORD_SCHEME_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_PKCS7_DATA_OID = bytes.fromhex("2a864886f70d010701")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JSON Web Signature lengths in bytes, by algorithm. An RSA signature has the same length as its key.
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": range(128, 2049)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


class PrivateKey(NamedTuple):
    """A detected private key of type ``kind`` that occupies the first ``size`` bytes of the input."""

    kind: str
    size: int


class _Value(NamedTuple):
    tag: int
    content: bytes
    parts: list["_Value"]
    end: int


def decode_base64(encoded: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that does not complete a byte."""
    trimmed = encoded[: len(encoded) - (len(encoded) % 4 == 1)]
    return base64.urlsafe_b64decode(trimmed + "=" * (-len(trimmed) % 4))


def detect_private_key(data: bytes | memoryview) -> PrivateKey | None:
    """Return the private key at the start of ``data``, if any. Public keys and certificates are not secrets."""
    try:
        if data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC:
            return PrivateKey("openssh_key", _find_openssh_key_end(data))
        value = _parse_der_value(bytes(data), 0, len(data), _MAX_DER_DEPTH)
    except ValueError:
        return None
    kind = _classify_der_key(value.parts) if value.tag == _SEQUENCE else None
    return PrivateKey(kind, value.end) if kind else None


def detect_jwt(segments: list[str]) -> tuple[str, int] | None:
    """Return the type and segment count of the JSON Web Token that starts the dot-separated ``segments``, if any."""
    try:
        header = json.loads(decode_base64(segments[0]))
    except (ValueError, RecursionError):
        return None
    if not isinstance(header, dict) or not isinstance(
        algorithm := header.get("alg"), str
    ):
        return None
    if "enc" in header:
        return ("jwe", 5) if len(segments) >= 5 and all(segments[2:5]) else None
    return (
        ("jwt", 3)
        if len(decode_base64(segments[2])) in _SIGNATURE_BYTES.get(algorithm, ())
        else None
    )


def _parse_der_value(data: bytes, start: int, limit: int, max_depth: int) -> _Value:
    """Parse one DER value. Nested values must fill its content exactly."""
    if start + 2 > limit or not max_depth:
        raise ValueError("cut off or nested too deeply")
    tag = data[start]
    size = data[start + 1]
    offset = start + 2
    if size >= 0x80:
        offset += size - 0x80
        size = int.from_bytes(data[start + 2 : offset])
        if size < 0x80:
            raise ValueError("length not in its shortest form")
    end = offset + size
    if end > limit:
        raise ValueError("longer than what holds it")
    value = _Value(tag, data[offset:end], [], end)
    while tag & _DER_CONSTRUCTED_BIT and offset < end:
        value.parts.append(_parse_der_value(data, offset, end, max_depth - 1))
        offset = value.parts[-1].end
    return value


def _classify_der_key(parts: list[_Value]) -> str | None:
    if len(parts) < 2:
        return None
    tags = [part.tag for part in parts]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _get_algorithm_oid(parts[0]).startswith(_PASSWORD_SCHEME_OIDS)
            else None
        )
    if tags[0] != _INTEGER or len(parts[0].content) != 1:
        return None
    version = parts[0].content[0]
    if version <= 1 and tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if version == 0 and tags == [_INTEGER] * 6:
        return "dsa_key"
    if version == 1 and tags[1] == _OCTETS and set(tags[2:]) <= {_CURVE, _PUBLIC_POINT}:
        return "ec_key"
    if (
        version <= 1
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _get_algorithm_oid(parts[1])
    ):
        return "pkcs8_key"
    return (
        "pkcs12_store"
        if version == 3 and _get_algorithm_oid(parts[1]) == _PKCS7_DATA_OID
        else None
    )


def _get_algorithm_oid(value: _Value) -> bytes:
    return (
        value.parts[0].content
        if value.parts and value.parts[0].tag == _OBJECT_ID
        else b""
    )


def _find_openssh_key_end(data: bytes) -> int:
    """Return the offset after the cipher name, KDF name, KDF options, single public key and private section."""

    def skip_string(offset: int) -> int:
        end = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if end > len(data):
            raise ValueError("cut off")
        return end

    key_count_offset = skip_string(skip_string(skip_string(len(OPENSSH_MAGIC))))
    private_offset = skip_string(key_count_offset + 4)
    if (
        int.from_bytes(data[key_count_offset : key_count_offset + 4]) != 1
        or skip_string(key_count_offset + 8) > private_offset
    ):
        raise ValueError("no single public key")
    return skip_string(private_offset)
