"""Encode batches of texts as token ids, tokenizing each distinct word only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cutbook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    iter_text_slices,
    to_utf8_bytes,
)

# An encoder clears its word cache once it exceeds this many entries.
MAX_KNOWN_WORDS = 1 << 19

_BYTES = np.arange(256)
_IS_WHITESPACE = np.isin(_BYTES, list(b" \t\n"))
_IS_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
_IS_NON_LETTER = (_BYTES < 128) & ~_IS_LETTER
# Bytes that cannot start whitespace. All non-ASCII spaces have one of these four UTF-8 lead bytes.
_IS_NON_WHITESPACE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class Encoder:
    """Batch encoder for a `tokenizers` definition. Special tokens are treated as plain text.

    Byte-level BPE never merges across the start of the whitespace character before a word, or
    across the end of a run of letters. For such tokenizers, texts are split at those boundaries and
    the pieces are looked up in a cache, which gives the same ids several times faster. Other
    tokenizers receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text yields an empty row."""
        if not self._by_word:
            return self._tokenize(texts)
        return RaggedArray.of_parts(
            [
                self._look_up(to_utf8_bytes(batch))
                for batch in iter_text_slices(texts, 1 << 21)
            ]
        )

    def _look_up(self, texts: RaggedArray) -> RaggedArray:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget()
        words = RaggedArray(texts.values, _find_safe_split_offsets(texts))
        cache_indices = self._numbers(words.to_binary())
        ids = self._ids.take(cache_indices)
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        num_cached = len(self._known)
        encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        ids = self._tokenize_words(to_utf8_bytes(encoded.dictionary[num_cached:]))
        self._known = encoded.dictionary
        self._ids = RaggedArray.of_parts([self._ids, ids])
        return encoded.indices.to_numpy()[num_cached:]

    def _tokenize_words(self, words: RaggedArray) -> RaggedArray:
        """Tokenize words concatenated at safe boundaries, then split the ids by word length."""
        starts = words.offsets[:-1]
        is_chunk_start = (words.sizes < 2) | ~_mark_word_starts(words.values)[starts]
        is_chunk_start[::256] = True
        chunks = RaggedArray(
            words.values, np.append(starts[is_chunk_start], len(words.values))
        )
        ids = self._tokenize(chunks.to_binary().cast(pa.string())).values
        return RaggedArray(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), words.offsets),
        )

    def _tokenize(self, texts: pa.Array) -> RaggedArray:
        ids, sizes = [], []
        for batch in iter_text_slices(texts, 1 << 16):
            encodings = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    np.uint32,
                )
            )
            sizes.extend(map(len, encodings))
        return RaggedArray.of_sizes(np.concatenate(ids), np.array(sizes, np.int64))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    model = tokenizer.model
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and tokenizer.normalizer is None
        and type(model).__name__ == "BPE"
        and not (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.unk_token
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the whitespace bytes that are followed by non-whitespace."""
    mask = _IS_WHITESPACE[data]
    mask[:-1] &= _IS_NON_WHITESPACE[data[1:]]
    mask[-1:] = False
    return mask


def _find_safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return byte offsets that no token can span."""
    is_boundary = np.append(_mark_word_starts(texts.values), True)
    # Trailing whitespace does not start a word, since the next byte belongs to the next text.
    is_boundary[np.maximum(texts.offsets - 1, 0)] = False
    is_boundary[1:-1] |= (
        _IS_LETTER[texts.values[:-1]] & _IS_NON_LETTER[texts.values[1:]]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
