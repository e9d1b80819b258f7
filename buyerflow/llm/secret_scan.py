"""Detect and redact secrets in text.

Three simple regexes match the `BASE_KINDS`: assignments to names like `password`, access key ids,
and long lowercase hex strings. Other base64 or hex runs are only candidates. Each is decoded and
reported only if it parses as a private key with consistent nested lengths, a JWT whose signature is
consistent with its header, HTTP Basic credentials, or text that itself contains a secret.
Checksums, images, certificates and public keys have similarly high entropy but fail these checks.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyerflow.llm import key_formats
from buyerflow.llm.columns import doc_id, sanitized_text
from buyerflow.llm.tasks import Batches, make_batch_udf, map_texts

BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[REDACTED]"
MIN_ASSIGNED_CHARS = 6
# Maximum number of nested base64 or hex encodings to decode.
MAX_DECODE_DEPTH = 3

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(
    rf"""({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

# Base64 may be line-wrapped, with escaped newlines when it appears inside a string literal.
_LINE_END = r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*"
# A dash is valid in URL-safe base64, but a run of dashes marks a PEM header or footer.
_BASE64_CHAR = r"(?:[\w+/]|-(?!--))"
_BASE64_LINE = re.compile(rf"(?:{_LINE_END}| )?({_BASE64_CHAR}++=*)", re.A)
_BASE64_RUN = re.compile(rf"(?<!\\)[A-Za-z0-9]{_BASE64_CHAR}{{23,}}+=*", re.A)
_HEX_RUN = re.compile(r"[0-9A-Fa-f]{32,}|(?:[0-9A-Fa-f]{2}:){15,}[0-9A-Fa-f]{2}")
_JWT = re.compile(r"(?<![\w-])e[wy][\w-]{14,}+(?:\.[\w-]*+){2,4}", re.A)
_BASIC_AUTH = re.compile(r"\bBasic +([A-Za-z0-9+/]{8,}=*)")
_USER_AND_PASSWORD = re.compile(rb"[\w.@+-]+:[!-~][ -~]{3,}")
_PRINTABLE = re.compile(rb"[ -~\t\r\n]{12,}")
# Every match of the patterns above also matches this prefilter, which is much cheaper in Arrow.
_PREFILTER_PATTERN = (
    rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|AKIA|[\w+/-]{{24}}|[\w-]{{16}}\.[\w-]*\.|Basic """
    r"|(?:[0-9A-Fa-f]{2}:){4}"
)

_SPAN_TYPE = "struct<kind: string, start: long, end: long>"


class Span(NamedTuple):
    """The location of a secret as code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the secret `spans` in its full `text`; see `find_secrets`.

    Null or empty texts have no spans. Duplicate rows and null ids are kept, other columns are
    ignored, and empty input returns no rows.
    """

    def scan(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            spans_by_row = {
                row: find_secrets(text) for row, text in _prefilter_texts(batch["text"])
            }
            spans = [spans_by_row.get(row, []) for row in range(len(batch))]
            yield {"doc_id": batch["doc_id"], "spans": spans}

    texts = docs.select(doc_id(), sanitized_text())
    return map_texts(texts, scan, f"doc_id long, spans array<{_SPAN_TYPE}>")


def redact_secrets(docs: DataFrame, replacement: str = REDACTED) -> DataFrame:
    """Replace each secret in `text` with `replacement`, merging overlapping spans.

    All rows are kept. Null texts, texts without secrets and all other columns are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = texts.to_pylist()
        for row, text in _prefilter_texts(texts):
            parts, last_end = [], 0
            for span in find_secrets(text):
                if span.start >= last_end:
                    parts += [text[last_end : span.start], replacement]
                last_end = max(last_end, span.end)
            redacted[row] = "".join([*parts, text[last_end:]])
        return pa.array(redacted, pa.string())

    redact_udf = make_batch_udf(docs.sparkSession, redact, "string")
    return docs.withColumn("text", redact_udf(F.make_valid_utf8("text")))


def find_secrets(text: str, max_depth: int = MAX_DECODE_DEPTH) -> list[Span]:
    """Return all secret spans in `text`, sorted by start offset.

    Ties are broken by `BASE_KINDS` order, followed by other kinds by name. Spans of different kinds
    may overlap.
    """
    spans = {*_find_base_spans(text), *_find_jwts(text), *_find_basic_credentials(text)}
    if max_depth:
        spans.update(
            _find_base64_secrets(text, max_depth - 1),
            _find_hex_secrets(text, max_depth - 1),
        )
    priority = {kind: rank for rank, kind in enumerate(BASE_KINDS)}
    return sorted(
        spans,
        key=lambda span: (span.start, priority.get(span.kind, len(priority)), span),
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def _find_base_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGN.finditer(text):
        if len(match[2]) >= MIN_ASSIGNED_CHARS:
            yield Span("assign", *match.span())
    yield from (Span("access", *match.span()) for match in _ACCESS.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


def _find_jwts(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        parts = match[0].split(".")
        for token in (parts, parts[:3]):
            if kind := key_formats.classify_jwt(token):
                yield Span(kind, match.start(), match.start() + len(".".join(token)))
                break


def _find_basic_credentials(text: str) -> Iterator[Span]:
    for match in _BASIC_AUTH.finditer(text):
        if _USER_AND_PASSWORD.fullmatch(key_formats.decode_base64(match[1])):
            yield Span("basic_auth", *match.span(1))


def _find_hex_secrets(text: str, max_depth: int) -> Iterator[Span]:
    for match in _HEX_RUN.finditer(text):
        digits = match[0].replace(":", "")
        if secret := _detect_decoded_secret(
            bytes.fromhex(digits[: len(digits) // 2 * 2]), max_depth
        ):
            yield Span(secret.kind, *match.span())


def _find_base64_secrets(text: str, max_depth: int) -> Iterator[Span]:
    """Yield spans of base64-encoded secrets, using the decoded length to exclude trailing text."""
    position = failed_unwrap_end = 0
    while match := _BASE64_RUN.search(text, position):
        lines, position = [match.span()], match.end()
        if match.start() >= failed_unwrap_end and not key_formats.parse_private_key(
            _decode_base64_lines(text, lines)
        ):
            lines = _find_wrapped_lines(text, *match.span())
        secret = _detect_decoded_secret(_decode_base64_lines(text, lines), max_depth)
        if not secret:
            # These lines are still checked individually, and the last may start a new wrapped run.
            failed_unwrap_end = max(failed_unwrap_end, lines[-1][0])
            continue
        remaining_chars = -(-secret.n_bytes // 3) * 4
        for start, end in lines:
            if remaining_chars > 0:
                position = min(start + remaining_chars, end)
                remaining_chars -= end - start
        yield Span(secret.kind, match.start(), position)


def _decode_base64_lines(text: str, lines: list[tuple[int, int]]) -> bytes:
    return key_formats.decode_base64("".join(text[start:end] for start, end in lines))


def _find_wrapped_lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Return the spans of a base64 run and its possible continuation lines.

    All lines must have the same width, except the last, which may be shorter.
    """
    lines, width = [(start, end)], end - start
    while end - start == width and text[end - 1] != "=":
        line = _BASE64_LINE.match(text, end)
        if not line or len(line[1]) > width:
            break
        start, end = line.span(1)
        lines.append((start, end))
    return lines


def _detect_decoded_secret(data: bytes, max_depth: int) -> key_formats.Key | None:
    """Detect a private key, or text with a secret other than plain hex, at the start of `data`."""
    if key := key_formats.parse_private_key(data):
        return key
    printable = _PRINTABLE.match(data)
    if printable and any(
        span.kind != "hex" for span in find_secrets(printable[0].decode(), max_depth)
    ):
        return key_formats.Key("encoded_secret", printable.end())
    return None
