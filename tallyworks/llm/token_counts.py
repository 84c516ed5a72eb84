"""Greedy WordPiece token counting in linear time (LinMaxMatch; Song et al., 2021).

Naive greedy matching repeatedly takes the longest matching piece, so it rescans characters many times. Here the
vocabulary is a trie in which every node stores the precomputed outcome of a mismatch: the number of pieces to
emit (pop count) and the node to resume from (failure link). Counting then reads each character once and never
constructs the pieces.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallyworks.llm.batches import Words
from tallyworks.llm.documents import sanitize_text
from tallyworks.llm.staging import configure_python_execution

WORD_ROOT, SUFFIX_ROOT, NOWHERE = 0, 1, -1
# Pre-tokens are matched independently. Each is an alphanumeric run or any other single non-whitespace character.
PRETOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
MEMO_WORDS, MEMO_WORD_LENGTH = 2**18, 64


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links and pop counts."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_ROOT, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(SUFFIX_ROOT, piece) for piece in continuation_pieces
        }
        self._failure, self._pops = [NOWHERE] * len(self._edges), [0] * len(self._edges)
        queue = deque([WORD_ROOT, SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (SUFFIX_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, character)
                )
                self._failure[node], self._pops[node] = link
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> "PieceAutomaton":
        """Build from a WordPiece vocabulary, where ``continuation_prefix`` marks pieces that continue a word."""
        pieces = list(pieces)
        continuation_pieces = [
            piece.removeprefix(continuation_prefix)
            for piece in pieces
            if piece.startswith(continuation_prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(continuation_prefix)],
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, model_path: str | Path) -> "PieceAutomaton":
        """Build from the text pieces of a SentencePiece model, where a U+2581 prefix marks word-initial pieces."""
        processor = SentencePieceProcessor(model_file=str(model_path))
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        pieces = [
            processor.id_to_piece(i)
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith("▁")]
        return cls(
            initial_pieces, [piece for piece in pieces if not piece.startswith("▁")]
        )

    def count(self, pretoken: str) -> int | None:
        """Return the number of pieces that greedy matching splits a pre-token into, or None if matching fails."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, total = WORD_ROOT, 0
        for character in pretoken:
            while (child := edges[node].get(character)) is None:
                total += pops[node]
                if (node := failure[node]) == NOWHERE:
                    return None
            node = child
        while node > SUFFIX_ROOT:
            total += pops[node]
            node = failure[node]
        return None if node == NOWHERE else total

    def measure(self, word: str) -> tuple[int, int]:
        """Return the total and unknown token counts across a word's pre-tokens."""
        counts = [self.count(pretoken) for pretoken in PRETOKEN_PATTERN.findall(word)]
        n_unknown = counts.count(None)
        return sum(filter(None, counts)) + n_unknown, n_unknown

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fall_back(self, parent: int, character: str) -> tuple[int, int]:
        node = self._failure[parent]
        pops = self._pops[parent]
        while node != NOWHERE and character not in self._edges[node]:
            node, pops = self._failure[node], pops + self._pops[node]
        return (NOWHERE, 0) if node == NOWHERE else (self._edges[node][character], pops)


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Punctuation is matched separately from adjacent letters. A pre-token that the vocabulary cannot encode counts
    as one unknown token, which is included in ``n_tokens``. Pre-token length is unlimited. Null and empty texts
    have zero counts. Rows are not deduplicated.
    """
    configure_python_execution(docs.sparkSession)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_measure = lru_cache(MEMO_WORDS)(automaton.measure)
        for batch in batches:
            words = Words.of(batch["text"])
            counts_per_word = [
                (
                    cached_measure(word)
                    if len(word) <= MEMO_WORD_LENGTH
                    else automaton.measure(word)
                )
                for word in words.distinct.to_numpy(zero_copy_only=False)
            ]
            n_tokens, n_unknown = map(
                words.totals, np.array(counts_per_word, np.int64).reshape(-1, 2).T
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_tokens": n_tokens,
                "n_unknown": n_unknown,
            }
            yield pa.record_batch(columns)

    texts_df = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts_df.mapInArrow(
        count_batches,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
