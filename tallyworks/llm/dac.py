"""Token file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks, least significant bits first. Level 0 stores the first chunk of every id, level 1
the second chunk of the ids that need one, and so on. Each level's bitmap flags the ids that continue. The number of
set bits before an id (its rank) is its index in the next level, and a rank directory allows computing it from a
single bitmap block. Small ids therefore take little space, and any id can be decoded with three small reads per level.

File layout (all sections are little-endian):

    header      magic (8 bytes), document count (u64), level count (u64), then each level's chunk width and length (u64)
    documents   ids (i64), null mask of the ids (u8), token offsets ending with the total token count (i64)
    per level   packed chunks; except on the last level, the bitmap and the rank at the start of each 512-bit block (u64)
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm.batches import lengths_to_offsets

MAGIC = b"TWDAC\x00\x00\x01"
CHUNK_WIDTHS = (8, 4, 4, 8, 8)
RANK_BITS = 512
RANK_BYTES = RANK_BITS // 8


def validate_chunk_widths(widths: Sequence[int]) -> None:
    """Check that chunks do not cross byte boundaries and can together represent any 32-bit id."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            "chunk widths must be 1, 2, 4 or 8 bits and add up to at least 32"
        )


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    packed = np.zeros(-(-len(chunks) * width // 8), np.uint8)
    for slot in range(8 // width):
        slot_chunks = chunks[slot :: 8 // width]
        packed[: len(slot_chunks)] |= slot_chunks << (slot * width)
    return packed


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    return np.stack(
        [(packed >> shift) & (2**width - 1) for shift in range(0, 8, width)], axis=1
    ).ravel()


def encode(
    doc_ids: pa.Array,
    offsets: np.ndarray,
    token_ids: np.ndarray,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> Iterator[bytes]:
    """Yield the serialized sections of a token file. ``offsets`` gives the document boundaries in ``token_ids``."""
    level_shapes, sections = [], []
    for width in widths:
        level_shapes += [width, len(token_ids)]
        sections.append(
            _pack_chunks(token_ids.astype(np.uint8) & (2**width - 1), width)
        )
        token_ids = token_ids >> width
        if not (has_next_chunk := token_ids > 0).any():
            break
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(token_ids) % RANK_BITS)), bitorder="little"
        )
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, RANK_BYTES).sum(axis=1)
        sections += [bitmap, lengths_to_offsets(block_popcounts)[:-1].astype("<u8")]
        token_ids = token_ids.compress(has_next_chunk)
    header = np.array([len(doc_ids), len(level_shapes) // 2, *level_shapes], "<u8")
    doc_sections = [
        np.asarray(doc_ids.fill_null(0), "<i8"),
        np.asarray(doc_ids.is_null()),
        offsets.astype("<i8"),
    ]
    yield MAGIC
    yield from (section.tobytes() for section in [header, *doc_sections, *sections])


class _LevelLayout(NamedTuple):
    """A level's chunk width and the byte offsets of its sections in the file."""

    width: int
    chunks: int
    bitmap: int
    directory: int


class TokenFileReader:
    """Random-access reader for an open token file. Reads only the bytes needed for the requested tokens."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self.n_documents, n_levels = self._read("<u8", 8, 2).tolist()
        level_shapes = self._read("<u8", 24, 2 * n_levels).reshape(-1, 2).tolist()
        self.n_tokens = level_shapes[0][1]
        self._documents = 24 + 16 * n_levels
        self._levels = []
        offset = self._documents + 17 * self.n_documents + 8
        for width, length in level_shapes:
            bitmap_offset = offset + -(-length * width // 8)
            n_blocks = -(-length // RANK_BITS)
            self._levels.append(
                _LevelLayout(
                    width, offset, bitmap_offset, bitmap_offset + n_blocks * RANK_BYTES
                )
            )
            offset = bitmap_offset + n_blocks * (RANK_BYTES + 8)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        offset, count = self._documents, self.n_documents
        doc_ids = pa.array(
            self._read("<i8", offset, count),
            mask=self._read("?", offset + 8 * count, count),
        )
        return doc_ids, self._read("<i8", offset + 9 * count, count + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.n_tokens}")
        return self._values(0, start, stop - start)

    def __getitem__(self, place: int) -> int:
        return int(self.tokens(place, place + 1)[0])

    def _values(self, depth: int, start: int, count: int) -> np.ndarray:
        level = self._levels[depth]
        values = self._fields(level.chunks, level.width, start, count).astype("<u4")
        if depth + 1 < len(self._levels):
            continued_indices = np.flatnonzero(
                self._fields(level.bitmap, 1, start, count).view(bool)
            )
            if len(continued_indices):
                values[continued_indices] |= (
                    self._values(
                        depth + 1, self._rank(level, start), len(continued_indices)
                    )
                    << level.width
                )
        return values

    def _rank(self, level: _LevelLayout, place: int) -> int:
        block, bit_offset = divmod(place, RANK_BITS)
        block_rank = self._read("<u8", level.directory + 8 * block, 1)[0]
        return int(block_rank) + int(
            self._fields(level.bitmap, 1, block * RANK_BITS, bit_offset).sum()
        )

    def _fields(
        self, section_offset: int, width: int, start: int, count: int
    ) -> np.ndarray:
        first_byte, n_skipped = divmod(start, 8 // width)
        packed = self._read(
            "u1", section_offset + first_byte, -(-(n_skipped + count) * width // 8)
        )
        return _unpack_chunks(packed, width)[n_skipped : n_skipped + count]

    def _read(self, dtype: str, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )
