"""Detect credentials in text using regex patterns and token efficiency.

A BPE vocabulary encodes natural language and code at three or four characters per token, but random strings at fewer
than two. In addition to matching three fixed patterns, the scanner therefore tokenises every long run of key
characters and flags those with a low ratio. Digests and identifiers can tokenise just as poorly without being
secrets, so they are excluded first.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm.documents import sanitize_text
from tallyworks.llm.staging import configure_python_execution

# (kind, pattern, minimum secret length). Each pattern's only capture group is the secret value.
SECRET_PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in SECRET_PATTERNS)
RANDOM_KIND = "random"

# Pre-tokenisation regex for byte-level BPE rank files.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches MD5, SHA-1 and SHA-2 hex digests, UUIDs, algorithm-prefixed digests, IPFS CIDs and timestamps.
DIGEST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        (?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}))
        | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})
        | (?i:md5|sha1|sha224|sha256|sha384|sha512)[-=][A-Za-z0-9+/_-]{22,88}
        | Qm[1-9A-HJ-NP-Za-km-z]{44}
        | \d{4}-?\d\d-?\d\dT\d\d(?:-?\d\d){0,2}Z?
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# One identifier or path segment: a single-case word or camel case with at most one acronym, plus optional digits.
IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[A-Z]++|[a-z]*+(?:\d{0,4}[A-Z][a-z]{2,}+)*+(?:[A-Z]{1,5}|[A-Z][a-z])?(?:\d{0,4}[A-Z][a-z]{2,}+)*+)\d*+"
)
SEPARATOR_PATTERN = re.compile(r"[+/_=-]")

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


@dataclass(frozen=True)
class TokenEfficiencySettings:
    """Thresholds for flagging a string as random: at least ``min_length`` long and below ``max_chars_per_token``."""

    min_length: int = 16
    max_chars_per_token: float = 1.9
    split_pattern: str = BYTE_LEVEL_SPLIT_PATTERN


def read_token_ranks(vocab_path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file."""
    lines = map(bytes.split, Path(vocab_path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def is_digest_or_identifier(candidate: str) -> bool:
    """Return whether the string contains only words and numbers after known digest formats are removed."""
    return all(
        IDENTIFIER_PART_PATTERN.fullmatch(part)
        for part in SEPARATOR_PATTERN.split(DIGEST_PATTERN.sub("", candidate))
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the spans matched by the fixed patterns, grouped by kind. Assignment spans include the key name."""
    for kind, pattern, min_length in SECRET_PATTERNS:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )


def find_random_spans(
    text: str, encoding: tiktoken.Encoding, settings: TokenEfficiencySettings
) -> Iterator[Span]:
    """Yield the spans of key-like strings that fall below the characters-per-token threshold."""
    for match in re.finditer(
        rf"[A-Za-z0-9+/_-]{{{settings.min_length},}}={{0,2}}", text
    ):
        if is_digest_or_identifier(candidate := match[0]):
            continue
        if len(candidate) < settings.max_chars_per_token * len(
            encoding.encode_ordinary(candidate)
        ):
            yield RANDOM_KIND, *match.span()


def find_secrets(
    docs: DataFrame,
    vocab_path: str | Path,
    settings: TokenEfficiencySettings = TokenEfficiencySettings(),
) -> DataFrame:
    """Return ``doc_id`` and the detected secret ``spans`` for each row, without a shuffle.

    Each span is (kind, start, end), with offsets in code points and an exclusive end. Spans are sorted by start,
    then by kind: assign, access, hex, random. Spans of different kinds may overlap, but a string matched by a
    pattern is not reported again as random. Null and empty texts have no spans. Rows are not deduplicated.
    """
    configure_python_execution(docs.sparkSession)
    ranks = read_token_ranks(vocab_path)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "scan",
            pat_str=settings.split_pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def find_spans(text: str) -> list[Span]:
            spans = list(find_pattern_spans(text))
            start_by_end = {end: start for _, start, end in reversed(spans)}
            spans += [
                span
                for span in find_random_spans(text, encoding, settings)
                if span[1] < start_by_end.get(span[2], span[2])
            ]
            return sorted(spans, key=lambda span: span[1])

        for batch in batches:
            spans = pa.array(
                [find_spans(text) for text in batch["text"].to_pylist()],
                ARROW_SPANS_TYPE,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(scan_batches, f"doc_id bigint, spans {SPANS_TYPE}")
