"""Per-task text encoders backed by the ``tokenizers`` library."""

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelcast.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

_WORDS_PER_CALL = 256
_PROBE_TEXT = " One two, it's\n(THREE)!! 45. Élan"
_TRAILING_PUNCTUATION = b'.,!?;:*#$%&")'
# The tokenizer treats a run of letters as one word, except for İ, which lowercases to a letter and a mark.
_SINGLE_WORD_PATTERN = r"^ ?[^\PLİ]+$"
# Combining marks start at U+0300, so none has a smaller UTF-8 lead byte.
_FIRST_MARK_BYTE = 0xCC
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


class TextEncoder:
    """Encodes texts into concatenated token ids and the offsets of the text boundaries.

    Ids are 16-bit if the vocabulary and ``max_id`` fit, and 32-bit otherwise.
    """

    def __init__(self, tokenizer_json: str, max_id: int = 0):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(max_id, *self.vocabulary.values()) < 1 << 16 else "<u4"
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self.ids(text.as_py()) for text in texts]
        return np.concatenate([self.ids(""), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self.id_type,
        )


class WordEncoder(TextEncoder):
    """Caches token ids so that each distinct word is encoded only once.

    Requires a tokenizer that lowercases, drops whitespace, and splits letters from punctuation.
    Raises ``ValueError`` for an incompatible tokenizer.
    """

    def __init__(self, tokenizer_json: str, max_id: int = 0):
        super().__init__(tokenizer_json, max_id)
        self._words = pa.array([], pa.string())
        self._packed_ids = pa.array([], pa.binary())
        self._special = [
            token.content.lower().encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(self.vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in self.vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, ord(" ")] = self._cuts[
            ord("a") : ord("z") + 1, list(_TRAILING_PUNCTUATION)
        ] = True
        if not np.array_equal(self(pa.array([_PROBE_TEXT]))[0], self.ids(_PROBE_TEXT)):
            raise ValueError("This tokenizer cannot work by word.")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._split(texts)
        matches = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        cache_misses = np.flatnonzero(cache_indices < 0)
        is_single_word = pc.match_substring_regex(
            words.dictionary.take(cache_misses), _SINGLE_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for word_indices, encode in (
            (cache_misses[is_single_word], self._encode_together),
            (cache_misses[~is_single_word], super().__call__),
        ):
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._words = pa.concat_arrays(
                [self._words, new_words := words.dictionary.take(word_indices)]
            )
            self._packed_ids = pa.concat_arrays(
                [self._packed_ids, to_binary_array(*encode(new_words))]
            )

        data, offsets = flatten_bytes(
            self._packed_ids.take(cache_indices).take(words.indices)
        )
        return data.view(self.id_type), offsets[word_offsets] // self.id_type.itemsize

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into words, keeping leading spaces, and return them with the text boundaries as word offsets."""
        data, offsets = flatten_bytes(texts)
        normalized = data.tobytes().translate(_WHITESPACE_TO_SPACE)
        lowercased = normalized.lower()
        # Preserve case if special tokens are present, since the tokenizer matches them before lowercasing.
        data = np.frombuffer(
            (
                normalized
                if any(token in lowercased for token in self._special)
                else lowercased
            ),
            np.uint8,
        )
        # Also preserve the case of a letter before a combining mark: some pairs compose only in lowercase.
        original_case = np.frombuffer(normalized, np.uint8)
        data = data.copy()
        np.copyto(
            data[:-1], original_case[:-1], where=original_case[1:] >= _FIRST_MARK_BYTE
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return to_binary_array(data, bounds).view(
            pa.string()
        ).dictionary_encode(), np.searchsorted(bounds, offsets)

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, falling back to one call per word if end-of-word tokens do not delimit them."""
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [self.ids(""), *(self.ids(" ".join(batch)) for batch in batches)]
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else super().__call__(words)
        )
