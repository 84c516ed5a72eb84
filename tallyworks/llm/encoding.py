"""Encode batches of texts as token ids."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    get_string_buffers,
    iter_batch_slices,
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
ENCODE_CALL_BYTES = 2**16
WORD_CACHE_BYTES = 2**26


def _supports_per_word_encoding(tokenizer_config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where no token crosses the boundary before a word's leading space."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    model = tokenizer_config["model"]
    added_tokens = tokenizer_config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and not any(
            map(
                model.get,
                [
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ],
            )
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )


class BatchEncoder:
    """Batch encoder that produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer supports it, texts are split before each word's leading space and each distinct word is encoded
    once. Results are cached until the cache exceeds ``WORD_CACHE_BYTES``. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._leads_word = np.arange(256) > 0x20
        self._leads_word[list(UNICODE_SPACE_LEAD_BYTES)] = False
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._leads_word[added_token.content.encode()[0]] = False
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, text_offsets = get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_positions = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_positions] = self._leads_word[data[space_positions + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = build_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        token_ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ].astype(np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets(np.array([len(ids) for ids in ids_per_text]))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, then return each word's cache index. ``words`` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > WORD_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode_words(new_words[batch_slice])
                    for batch_slice in iter_batch_slices(new_words, ENCODE_CALL_BYTES)
                ),
            ]
        )
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoded,) = self._tokenizer.encode_batch_fast(
            [word_strings], is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.array(encoded.ids, np.uint32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            get_string_buffers(words)[1],
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), token_ids)
