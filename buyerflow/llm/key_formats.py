"""Detect private keys and signed tokens by parsing their structure rather than by entropy."""

import base64
import binascii
import json
from typing import NamedTuple

# DER tags.
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16

# DER-encoded OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
_ENCRYPTION_OIDS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
# OID prefix for PKCS #7 content types.
_CONTENT_TYPE_OID = bytes.fromhex("2a864886f70d0107")

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JSON Web Signature (JWS) algorithm.
_RSA_SIGNATURE_LENGTHS = range(128, 2049)
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    "RS256": _RSA_SIGNATURE_LENGTHS,
    "RS384": _RSA_SIGNATURE_LENGTHS,
    "RS512": _RSA_SIGNATURE_LENGTHS,
    "PS256": _RSA_SIGNATURE_LENGTHS,
    "PS384": _RSA_SIGNATURE_LENGTHS,
    "PS512": _RSA_SIGNATURE_LENGTHS,
}


class Key(NamedTuple):
    kind: str
    n_bytes: int


class _MalformedKeyError(ValueError):
    pass


class _Element(NamedTuple):
    tag: int
    content: memoryview
    children: list["_Element"]
    n_bytes: int


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    unpadded = unpadded[: len(unpadded) - (len(unpadded) % 4 == 1)]
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except (binascii.Error, ValueError):
        return b""


def parse_private_key(data: bytes) -> Key | None:
    """Parse the private key at the start of `data`, if any. Ignore public keys and certificates."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return Key("openssh_key", _openssh_length(data))
        root = _parse_der_element(memoryview(data), _MAX_NESTING)
    except _MalformedKeyError:
        return None
    kind = _classify_der_key(root.children) if root.tag == SEQUENCE else None
    return Key(kind, root.n_bytes) if kind else None


def classify_jwt(parts: list[str]) -> str | None:
    """Classify a JWT's dot-separated `parts` by header and signature length, or return None."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    match header, len(parts):
        case {"alg": str(), "enc": str()}, 5 if len(decode_base64(parts[4])) in (
            16,
            24,
            32,
        ):
            return "encrypted_token"
        case {"alg": str(algorithm)}, 3:
            if len(decode_base64(parts[2])) in SIGNATURE_BYTES.get(algorithm, ()):
                return "signed_token"
    return None


def _parse_der_element(data: memoryview, remaining_depth: int) -> _Element:
    """Parse the DER element at the start of `data`. Any children must span its content exactly."""
    if len(data) < 2 or data[1] == 0x80 or not remaining_depth:
        raise _MalformedKeyError
    tag, length, start = data[0], data[1], 2
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[2:start])
    if start + length > len(data):
        raise _MalformedKeyError
    content = unparsed = data[start : start + length]
    children = []
    while tag & _CONSTRUCTED and len(unparsed):
        children.append(_parse_der_element(unparsed, remaining_depth - 1))
        unparsed = unparsed[children[-1].n_bytes :]
    return _Element(tag, content, children, start + length)


def _classify_der_key(fields: list[_Element]) -> str | None:
    tags = [field.tag for field in fields]
    integers = [
        int.from_bytes(field.content) for field in fields if field.tag == INTEGER
    ]
    if tags[:9] == [INTEGER] * 9:
        version, modulus, _, _, first_prime, second_prime = integers[:6]
        is_multi_prime = version == 1 and tags[9:] == [SEQUENCE]
        return (
            "rsa_key"
            if is_multi_prime or modulus == first_prime * second_prime > 0
            else None
        )
    if tags == [INTEGER] * 6:
        version, prime, order = integers[:3]
        return "dsa_key" if version == 0 and order > 1 and prime % order == 1 else None
    if (
        tags[:3] == [INTEGER, SEQUENCE, OCTETS]
        and integers[0] <= 1
        and _object_id(fields[1])
    ):
        return "pkcs8_key"
    if (
        tags[:2] == [INTEGER, OCTETS]
        and integers[0] == 1
        and 20 <= len(fields[1].content) <= 72
    ):
        return "ec_key"
    if tags == [SEQUENCE, OCTETS] and _object_id(fields[0]).startswith(
        _ENCRYPTION_OIDS
    ):
        return "encrypted_key"
    if tags[:2] == [INTEGER, SEQUENCE] and integers[0] == 3:
        return (
            "key_store" if _object_id(fields[1]).startswith(_CONTENT_TYPE_OID) else None
        )
    return None


def _object_id(sequence: _Element) -> bytes:
    starts_with_oid = sequence.children and sequence.children[0].tag == OBJECT_ID
    return bytes(sequence.children[0].content) if starts_with_oid else b""


def _openssh_length(data: bytes) -> int:
    """Return the byte length of an OpenSSH private key by reading its length-prefixed fields."""
    position = len(_OPENSSH_MAGIC)

    def read_bytes(n_bytes: int) -> bytes:
        nonlocal position
        position += n_bytes
        if position > len(data):
            raise _MalformedKeyError
        return data[position - n_bytes : position]

    def read_field() -> bytes:
        return read_bytes(int.from_bytes(read_bytes(4)))

    cipher, _kdf_name, _kdf_options = read_field(), read_field(), read_field()
    public_keys = [read_field() for _ in range(int.from_bytes(read_bytes(4)))]
    private = read_field()
    # An unencrypted private section starts with two identical check integers.
    if (
        not public_keys
        or len(private) < 8
        or (cipher == b"none" and private[:4] != private[4:8])
    ):
        raise _MalformedKeyError
    return position
