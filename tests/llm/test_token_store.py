import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import dac, queries
from tallyworks.llm.encoding import BatchEncoder
from tallyworks.llm.token_store import TokenStore
from tallyworks.llm.vocabularies import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    read_table_rows,
)
from tests.support import make_df, values

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "a",
    "The",
    "é",
    "7",
    "'s",
    "'",
    "ll",
]
EDGE_CASE_FRAGMENTS += [".", ",", "!", "<|endoftext|>", "<", "|", ">", "🙂", "—", "́"]


@pytest.fixture(scope="module")
def bpe_file() -> Path:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(bpe_file):
    tokenizer = Tokenizer.from_file(str(bpe_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(bpe_file) -> BatchEncoder:
    return BatchEncoder(bpe_file.read_text(encoding="utf-8"))


class ByteCountingFile:
    def __init__(self, content: bytes) -> None:
        self.content, self.bytes_read = content, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.bytes_read += size
        return self.content[offset : offset + size]


def make_encoded_file(ids, widths=dac.CHUNK_WIDTHS) -> ByteCountingFile:
    return ByteCountingFile(
        b"".join(
            dac.encode(
                pa.array([1]), np.array([0, len(ids)]), np.array(ids, np.uint32), widths
            )
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        max_size=40,
    ),
    st.sampled_from([dac.CHUNK_WIDTHS, (8,) * 4, (1, 2, 4, 8, 8, 8, 1)]),
)
def test_ids_round_trip_through_range_reads_and_random_access(ids, widths):
    reader = dac.TokenFileReader(make_encoded_file(ids, widths))
    assert (
        reader.tokens(0, len(ids)).tolist()
        == [reader[position] for position in range(len(ids))]
        == ids
    )


def test_random_access_reads_few_bytes_and_small_ids_compress():
    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 200_000), 50_000)
    encoded_file = make_encoded_file(ids)
    reader = dac.TokenFileReader(encoded_file)
    for position in (0, 511, 512, 513, 123_456, 199_999):
        encoded_file.bytes_read = 0
        assert reader[position] == ids[position]
        assert encoded_file.bytes_read <= 150
    assert reader.tokens(70_001, 72_345).tolist() == ids[70_001:72_345].tolist()
    assert len(encoded_file.content) < 1.5 * len(ids)
    with pytest.raises(IndexError):
        reader[200_000]


def test_rejects_chunk_widths_too_narrow_for_id_range():
    with pytest.raises(ValueError):
        dac.validate_chunk_widths((8, 8))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_normalizing_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("word_bpe_49k.json")
    text = "Two  Words,\nthen more"
    ids, _ = BatchEncoder(path.read_text(encoding="utf-8")).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_edge_case_rows_round_trip_in_id_order_and_orphan_files_are_ignored(
    spark, tmp_path, bpe_file, ids_of
):
    rows = EDGE_CASE_ROWS + [(n * 7 % 50, generate_text(n, n)) for n in range(50)]
    store = TokenStore(spark, str(tmp_path)).write(
        documents(spark, rows), bpe_file, end_id=3, file_text_bytes=500
    )
    (tmp_path / "tokens" / "left-by-a-lost-task.dac").write_bytes(b"half a file")
    stored_rows = values(store.documents(), "start", "doc_id", "n_tokens", "ids")
    tokens = [np.frombuffer(row[3], "<u4").tolist() for row in stored_rows]
    assert [row[1] for row in stored_rows] == [row[0] for row in sort_rows(rows)]
    expected = [(doc_id, [*ids_of(text), 3]) for doc_id, text in rows]
    assert sort_rows(
        [(row[1], ids) for row, ids in zip(stored_rows, tokens)]
    ) == sort_rows(expected)
    assert [row[0] for row in stored_rows] == np.cumsum(
        [0] + [row[2] for row in stored_rows]
    )[:-1].tolist()

    stream = [token for ids in tokens for token in ids]
    positions = [0, 1, 1, 777, 5000, len(stream) - 1, len(stream), -1, None]
    lookup_results = store.tokens_at(
        make_df(
            spark,
            "position bigint",
            *[{"position": position} for position in positions],
        )
    )
    assert values(lookup_results) == [
        (position, stream[position]) for position in (0, 1, 777, 5000, len(stream) - 1)
    ]


def test_empty_input_writes_empty_store(spark, tmp_path, bpe_file):
    assert (
        TokenStore(spark, str(tmp_path))
        .write(documents(spark, []), bpe_file)
        .documents()
        .count()
        == 0
    )


def test_query_matches_full_text_tokenization(spark, sample_data, ids_of):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    ):
        ids = np.array([*ids_of(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert values(queries.addressable_token_ids(spark, sample_data)) == expected
