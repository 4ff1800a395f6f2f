"""Detect private keys and signed tokens by validating their structure.

Each check parses the full encoding and requires every nested length to match exactly, so random
bytes, placeholders, truncated keys, public keys and certificates are all rejected.
"""

import base64
import json
import math

KEY_KINDS = (
    "rsa_key",
    "dsa_key",
    "ec_key",
    "pkcs8_key",
    "encrypted_key",
    "openssh_key",
    "openpgp_key",
)

# ASN.1 tags, and the bit that marks a constructed (nested) value.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# Recursion limit, deeper than any key format needs.
_MAX_NESTING = 16

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENPGP_SECRET_KEY = 5

# Valid signature sizes in bytes for each algorithm in RFC 7518, RFC 8037 and RFC 8812.
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = "".join(text.split()).rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def private_key_kind(data: bytes) -> str | None:
    """Return the ``KEY_KINDS`` entry that matches the entire input, or ``None``."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _openssh_kind(_ByteReader(data[len(_OPENSSH_MAGIC) :]))
        return (
            _der_kind(data)
            if data[:1] == bytes([_SEQUENCE])
            else _openpgp_kind(_ByteReader(data))
        )
    except ValueError:
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the JSON header names a known signing algorithm and the signature size matches."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
        valid_sizes = _SIGNATURE_SIZES[algorithm]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return bool(decode_base64(payload)) and len(decode_base64(signature)) in valid_sizes


class _ByteReader:
    """Reads fields sequentially from a byte buffer, raising ``ValueError`` if it is truncated."""

    def __init__(self, data: bytes):
        self._data, self._at = data, 0

    def left(self) -> int:
        return len(self._data) - self._at

    def take(self, size: int) -> bytes:
        if size > self.left():
            raise ValueError("a field is longer than what holds it")
        self._at += size
        return self._data[self._at - size : self._at]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))

    def sized(self) -> bytes:
        return self.take(self.number(4))


def _parse_der_values(data: bytes, depth: int = 0) -> list[tuple[int, bytes | list]]:
    """Parse all of ``data`` into DER (tag, content) pairs, recursing into constructed values."""
    if depth > _MAX_NESTING:
        raise ValueError("nested too deeply for a key")
    reader, values = _ByteReader(data), []
    while reader.left():
        tag, size = reader.take(2)
        content = reader.take(size if size < 0x80 else reader.number(size - 0x80))
        values.append(
            (
                tag,
                (
                    _parse_der_values(content, depth + 1)
                    if tag & _CONSTRUCTED
                    else content
                ),
            )
        )
    return values


def _der_kind(data: bytes) -> str | None:
    [(_, fields)] = _parse_der_values(data)
    tags = [tag for tag, _ in fields]
    contents = [content for _, content in fields]
    integers = [int.from_bytes(content) for tag, content in fields if tag == _INTEGER]
    if tags == [_SEQUENCE, _OCTETS]:
        return (
            "encrypted_key"
            if _parse_algorithm_oid(contents[0]).startswith(_PASSWORD_SCHEMES)
            else None
        )
    if not integers or integers[0] > 1:
        return None
    if tags[:9] == [_INTEGER] * 9:
        modulus = integers[1]
        prime_product = math.prod(integers[4:6])
        return (
            "rsa_key"
            if 1 < prime_product <= modulus and modulus % prime_product == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        prime, order = integers[1:3]
        return "dsa_key" if order > 1 and prime % order == 1 else None
    if tags[:2] == [_INTEGER, _OCTETS]:
        return "ec_key" if integers[0] == 1 and 20 <= len(contents[1]) <= 72 else None
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and _parse_algorithm_oid(contents[1]):
        return "pkcs8_key" if len(_parse_der_values(contents[2])) == 1 else None
    return None


def _parse_algorithm_oid(algorithm_identifier: list) -> bytes:
    (tag, oid), *_ = algorithm_identifier
    return oid if tag == _OBJECT_ID else b""


def _openssh_kind(reader: _ByteReader) -> str | None:
    cipher = reader.sized()
    _kdf_name = reader.sized()
    _kdf_options = reader.sized()
    key_types = [_ByteReader(reader.sized()).sized() for _ in range(reader.number(4))]
    private_section = _ByteReader(reader.sized())
    # The only trailing data allowed is an AEAD cipher's authentication tag.
    if not key_types or reader.left() not in (0, 16):
        return None
    if cipher != b"none":
        return "encrypted_key"
    checkints_match = private_section.take(4) == private_section.take(4)
    return (
        "openssh_key"
        if checkints_match and private_section.sized() == key_types[0]
        else None
    )


def _openpgp_kind(reader: _ByteReader) -> str | None:
    tag, body = _read_openpgp_packet(reader)
    if tag != _OPENPGP_SECRET_KEY or len(body) < 64 or body[0] not in (4, 5, 6):
        return None
    while reader.left():
        _read_openpgp_packet(reader)
    # The public-key algorithm ID follows the version and creation timestamp.
    return "openpgp_key" if body[5] in (1, 2, 3) or 16 <= body[5] <= 28 else None


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, bytes]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    size = reader.number(1)
    if size == 255:
        size = reader.number(4)
    elif size >= 192:
        size = (size - 192) * 256 + reader.number(1) + 192
    return header & 0x3F, reader.take(size)
