"""Test pattern-based and structural secret detection. All keys, tokens and passwords are fake."""

import base64
import json
import random
import textwrap

import pytest
from tests.llm.samples import sha256
from weirline.llm.key_formats import private_key_kind


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def sized(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_pem(
    data: bytes, label: str = "PRIVATE KEY", header: str = "", footer: str = ""
) -> str:
    body = textwrap.fill(b64(data), 64)
    return f"-----BEGIN {label}-----\n{header}{body}\n{footer}-----END {label}-----"


def make_jwt(algorithm: object, signature_size: int) -> str:
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        b"\xfb" * signature_size,
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**127 - 1, 2**107 - 1
RSA_PRIVATE_KEY = encode_der(0x30, integers(0, P * Q, 65537, 12345, P, Q, 1, 2, 3))
RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
PBES2_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))
)
SSH_PUBLIC_KEY = sized(b"ssh-ed25519", bytes(32))
SSH_KEYS = (1).to_bytes(4) + sized(SSH_PUBLIC_KEY, b"samesame" + SSH_PUBLIC_KEY)
KEYS = {
    "rsa_key": RSA_PRIVATE_KEY,
    "dsa_key": encode_der(0x30, integers(0, P * Q + 1, Q, P, P, Q)),
    "ec_key": encode_der(
        0x30,
        integers(1),
        encode_der(4, bytes(range(48))),
        encode_der(0xA0, encode_der(6, b"\x2b\x81")),
    ),
    "pkcs8_key": encode_der(
        0x30, integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_PRIVATE_KEY)
    ),
    "encrypted_key": encode_der(0x30, PBES2_ALGORITHM_ID, encode_der(4, bytes(64))),
    "openssh_key": b"openssh-key-v1\0" + sized(b"none", b"none", b"") + SSH_KEYS,
    "openpgp_key": b"\xc5\x46\x04\0\0\0\0\x16" + bytes(64) + b"\xb4\x02me",
}


def test_corrupted_keys_do_not_raise():
    rng = random.Random(0)
    for key in [*KEYS.values()] * 300:
        corrupted = bytearray(key)
        corrupted[rng.randrange(24)] = rng.randrange(256)
        assert private_key_kind(bytes(corrupted)) in (None, *KEYS)
