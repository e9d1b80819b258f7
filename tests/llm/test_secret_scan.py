"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import base64
import json
import re
import textwrap
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buyerflow.llm import jobs
from buyerflow.llm.key_formats import INTEGER, OBJECT_ID, OCTETS, SEQUENCE
from buyerflow.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import assert_same_table
from tests.llm.corpus import SCHEMA, make_doc, make_docs_df, read_rows, write_table


def random_bytes(n_bytes: int) -> bytes:
    return Random(n_bytes).randbytes(n_bytes)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def integers(*values: int) -> list[bytes]:
    return [
        encode_der(INTEGER, value.to_bytes(value.bit_length() // 8 + 1))
        for value in values
    ]


def encode_algorithm_identifier(oid_hex: str) -> bytes:
    return encode_der(SEQUENCE, encode_der(OBJECT_ID, bytes.fromhex(oid_hex)))


def encode_length_prefixed(*fields: bytes) -> bytes:
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_jwt(header: dict, *parts: bytes) -> str:
    encoded = map(base64.urlsafe_b64encode, [json.dumps(header).encode(), *parts])
    return ".".join(part.decode().rstrip("=") for part in encoded)


P, Q = 2**521 - 1, 2**127 - 1
RSA_KEY = encode_der(SEQUENCE, *integers(0, P * Q, 65537, 11, P, Q, 3, 5, 7))
OPENSSH_HEADER = (
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(SEQUENCE, *integers(0, 6 * Q + 1, Q, 2, 12345, 678)),
    "ec_key": encode_der(SEQUENCE, *integers(1), encode_der(OCTETS, random_bytes(32))),
    "pkcs8_key": encode_der(
        SEQUENCE,
        *integers(0),
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(OCTETS, RSA_KEY),
    ),
    "encrypted_key": encode_der(
        SEQUENCE,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(OCTETS, random_bytes(200)),
    ),
    "key_store": encode_der(
        SEQUENCE,
        *integers(3),
        encode_algorithm_identifier("2a864886f70d010701"),
        encode_algorithm_identifier("2b0e03"),
    ),
    "openssh_key": OPENSSH_HEADER
    + encode_length_prefixed(random_bytes(51), b"samesame" + random_bytes(90)),
    "encoded_secret": b"[database]\npassword = hunter2hunter2\n",
}
ENCRYPTED_TOKEN = make_jwt(
    {"alg": "dir", "enc": "A128GCM"}, b"", b"iv", b"x", random_bytes(16)
)
INVALID_KEYS = {
    "random bytes": random_bytes(300),
    "cut-off key": RSA_KEY[:-3],
    "wrong inner length": RSA_KEY[:5] + b"\x02" + RSA_KEY[6:],
    "modulus without its primes": encode_der(
        SEQUENCE, *integers(0, P * Q + 2, 65537, 11, P, Q, 3, 5, 7)
    ),
    "public key": encode_der(
        SEQUENCE,
        encode_algorithm_identifier("2a864886f70d010101"),
        encode_der(0x03, random_bytes(270)),
    ),
    "unequal check numbers": OPENSSH_HEADER
    + encode_length_prefixed(random_bytes(51), b"one two " + random_bytes(90)),
    "harmless text": b"Nothing but an ordinary sentence, encoded for transport.",
}


def find_validated_secrets(text: str) -> list[tuple[str, str]]:
    spans = find_secrets(text)
    return [
        (kind, text[start:end]) for kind, start, end in spans if kind not in BASE_KINDS
    ]


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assignments = re.finditer(
        rf"""({keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", lowered
    )
    spans = [
        *(("assign", *m.span()) for m in assignments if len(m[2]) >= 6),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("kind", KEYS)
@pytest.mark.parametrize("line_end", ["", "\n", "\r\n    ", r"\n", " "])
def test_detects_full_key_regardless_of_line_wrapping(kind, line_end):
    body = line_end.join(textwrap.wrap(b64(KEYS[kind]), 64, break_on_hyphens=False))
    text = f"é -----BEGIN KEY-----{line_end}{body}{line_end or ' '}more"
    assert find_validated_secrets(text) == [(kind, body)]


@pytest.mark.parametrize("kind", KEYS)
def test_detects_hex_encoded_keys(kind):
    for hex_key in (KEYS[kind].hex().upper(), KEYS[kind].hex(":")):
        assert find_validated_secrets(f"key {hex_key}.") == [(kind, hex_key)]


@pytest.mark.parametrize("name", INVALID_KEYS)
def test_ignores_invalid_key_candidates(name):
    assert (
        find_validated_secrets(
            f"{b64(INVALID_KEYS[name])}, {INVALID_KEYS[name].hex().upper()}"
        )
        == []
    )


def test_detects_keys_in_long_list_of_fixed_width_values():
    key = b64(KEYS["ec_key"])
    lines = [b64(random_bytes(len(KEYS["ec_key"]))), key] * 5000
    for values in (lines, lines[1::2]):
        assert find_validated_secrets("\n".join(values)) == [("ec_key", key)] * 5000


def test_detects_double_base64_encoded_key():
    encoded = b64(f"key: {b64(RSA_KEY)}".encode())
    assert find_validated_secrets(f"data: {encoded}") == [("encoded_secret", encoded)]


@pytest.mark.parametrize(
    ("token", "kind"),
    [
        (make_jwt({"alg": "HS256"}, b'{"sub":"x"}', random_bytes(32)), "signed_token"),
        (make_jwt({"alg": "RS256"}, b"", random_bytes(256)), "signed_token"),
        (ENCRYPTED_TOKEN, "encrypted_token"),
        (make_jwt({"alg": "HS256"}, b'{"sub":"x"}', random_bytes(20)), None),
        (make_jwt({"alg": "none"}, b'{"sub":"x"}', b""), None),
        (make_jwt({"typ": "no algorithm"}, b"{}", random_bytes(32)), None),
    ],
)
def test_jwt_header_must_be_consistent_with_signature(token, kind):
    assert find_validated_secrets(f"Bearer {token}. Next") == (
        [(kind, token)] if kind else []
    )


def test_detects_basic_auth_credentials():
    credentials = b64(b"ada:opensesame")
    assert find_validated_secrets(
        f"Authorization: Basic {credentials}; Basic knowledge"
    ) == [("basic_auth", credentials)]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"PassWord token apikey API_KEY ſecret = : ' AKIA".split(),
                " ",
                "\n",
                "é",
                '"',
            ]
            + ["0123456789ab", "ABCDEFGH", "x.y"]
        ),
        max_size=14,
    ).map("".join)
)
def test_base_patterns_match_reference(text):
    assert [
        span for span in find_secrets(text) if span.kind in BASE_KINDS
    ] == find_base_spans(text)


def test_job_reports_all_spans(spark, sample_dir, tmp_path):
    injected_texts = [
        *(f"\U0001f600 {b64(key)}" for key in KEYS.values()),
        ENCRYPTED_TOKEN,
        f"Basic {b64(b'a:bcdef')}",
        RSA_KEY.hex(":"),
        None,
    ]
    rows = read_rows(sample_dir, "documents") + [
        make_doc(-n, t) for n, t in enumerate(injected_texts, 1)
    ]
    data_dir = write_table(tmp_path, "documents", pa.Table.from_pylist(rows, SCHEMA))

    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc_id, text):
        base_spans = find_base_spans(text)
        counts = (sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS)
        digest = sha256(serialize_spans(base_spans).encode()).hexdigest()
        return doc_id, *counts, digest, serialize_spans(find_secrets(text))

    actual = sorted(jobs.secret_spans(spark, data_dir).collect())
    assert actual == sorted(
        build_expected_row(row["doc_id"], row["text"] or "") for row in rows
    )
    assert all(row.spans for row in actual[1 : len(injected_texts)])


def test_redaction_merges_overlaps_and_removes_all_secrets(spark):
    text = f'é token = "{"ab12" * 10}" and AKIA{"Z" * 16}, then {b64(RSA_KEY)} end'
    (row,) = redact_secrets(make_docs_df(spark, [make_doc(1, text)])).collect()
    assert row.text == 'é [REDACTED]" and [REDACTED], then [REDACTED] end'
    assert find_secrets(row.text) == []


def test_edge_case_rows(odd):
    rows = scan_secrets(odd).collect()
    assert len(rows) == odd.count()
    assert [row for row in rows if row.spans] == [(5, [("hex", 0, 70_000)])]
    clean_docs = odd.filter("NOT doc_id <=> 5")
    assert sorted(redact_secrets(clean_docs).collect(), key=str) == sorted(
        clean_docs.collect(), key=str
    )


def test_empty_table(empty):
    assert scan_secrets(empty).collect() == []
    assert_same_table(redact_secrets(empty), empty)
