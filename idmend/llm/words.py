"""Word tokenization and n-grams, as column expressions and as Arrow operations for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# List characters individually: Java regex uses a lookup table for them, but tests ranges in turn, which is far slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
# Matches runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = f"[^{_SEPARATORS}]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def tokenize_words(text: Column | str) -> Column:
    """Split text into words, lowercasing only A-Z so that the result is locale-independent."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: on pure ASCII, `lower` is equivalent and cheaper.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC), 0)


def map_sliding_windows(
    array_col: str, size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `size` array elements. Shorter arrays produce an empty array."""
    starts = F.sequence(F.lit(1), F.size(array_col) - size + 1)
    mapped_windows = F.transform(
        starts, lambda start: func(F.slice(array_col, start, size))
    )
    return F.when(F.size(array_col) >= size, mapped_windows).otherwise(F.array())


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize `texts` as `tokenize_words` does, returning the flattened words and each text's word count."""
    normalized = [
        text.translate(_NORMALIZATION_TABLE).strip() or None
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    words = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    return words.flatten().dictionary_encode(), words.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)
