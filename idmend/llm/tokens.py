"""Text tokenization. In a DataFrame, each text's `ids` are packed into one binary value as little-endian uint32."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from idmend.llm.arrays import sizes_to_offsets

ID_TYPE = np.dtype("<u4")
# Bytes of text per encoding batch.
BATCH_BYTES = 4_000_000
# Word cache limit, about 100 MB per Python worker.
MAX_KNOWN_WORDS = 650_000
WORDS_PER_CALL = 128

_SPACING_PROBE = " It's  two\twords,\n\nor 12 3\r\n\x0b\x0c. ' s of the.'s, e.g.,a.5 ́é ΟΣ a.Σ 字 字 "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class Encoder:
    """Wraps a `tokenizers` vocabulary and an end-of-document id. It is broadcast, so executors don't need the file.

    Most words in a corpus are repeats. If the tokenizer has an end-of-word suffix and is insensitive to
    whitespace, each distinct word is encoded once and cached, which produces the same ids several times
    faster. Other tokenizers encode the full texts.
    """

    def __init__(self, path: str, end_id: int):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.end_id = end_id
        self.largest_id = max(end_id, *vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._known: dict[str, bytes] = {}
        self._by_word = bool(suffix) and self._ignores_spacing()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without special tokens."""
        return (
            self._word_by_word(texts)
            if self._by_word
            else self._whole(texts.to_pylist())
        )

    def encode_documents(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, followed by the end-of-document id."""
        end_token = np.array([self.end_id], ID_TYPE).tobytes()
        return [ids + end_token for ids in self.encode(texts)]

    def _ignores_spacing(self) -> bool:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        preserves_added_tokens = set(added_tokens) <= set(
            _pretokenize(pa.array(added_tokens, pa.string())).flatten().to_pylist()
        )
        return preserves_added_tokens and self._word_by_word(
            pa.array([_SPACING_PROBE])
        ) == self._whole([_SPACING_PROBE])

    def _whole(self, texts: list[str]) -> list[bytes]:
        # Encode one text per call: larger batches are multithreaded, but Spark gives each task only one core.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = _pretokenize(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded_words = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                word_lists.offsets, encoded_words.take(words.indices)
            ),
            b"",
        ).to_pylist()

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > MAX_KNOWN_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(len(self._known) - MAX_KNOWN_WORDS * 3 // 4):
                self._known.popitem()
        cached_ids = list(map(self._known.get, words))
        cache_misses = [word for word, ids in zip(words, cached_ids) if ids is None]
        alpha_words = list(filter(str.isalpha, cache_misses))
        non_alpha_words = list(filterfalse(str.isalpha, cache_misses))
        self._known.update(zip(non_alpha_words, self._whole(non_alpha_words)))
        for batch in batched(alpha_words, WORDS_PER_CALL):
            self._known.update(zip(batch, self._in_one_call(batch)))
        return [ids or self._known[word] for word, ids in zip(words, cached_ids)]

    def _in_one_call(self, words: Sequence[str]) -> list[bytes]:
        """Encode alphabetic words as a single text, then split the token ids at word boundaries."""
        (ids,) = self._whole([" ".join(words)])
        end_offsets = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        if len(end_offsets) != len(words):
            return self._whole(list(words))
        return [
            ids[start:stop]
            for start, stop in pairwise([0, *(end_offsets * ID_TYPE.itemsize).tolist()])
        ]


def _pretokenize(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and before a period or comma that follows a-z, which yields far fewer distinct words."""
    data = np.frombuffer(
        b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""]), np.uint8
    )
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_positions = punct_positions[
        (data[punct_positions - 1] >= ord("a"))
        & (data[punct_positions - 1] <= ord("z"))
    ]
    buffers = (offsets + np.searchsorted(split_positions, offsets)).astype(
        np.int32
    ), np.insert(data, split_positions, ord(" "))
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )
