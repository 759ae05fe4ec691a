"""Encode text with a Hugging Face `tokenizers` vocabulary."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.common.arrays import unflatten_bytes, python_values, slices_by_size
from millrace.llm.tokens.segments import ID_TYPE, SLICE_BYTES, SegmentEncoder

# A rare single-token word. An added special token would also work, but at twice the cost.
_WORD_SEPARATOR = " \x01 "
_PUNCTUATION = b".,:;!?"
_WORDS_PER_CALL = 1000


def tokenize_to_bytes(
    text: Column, tokenizer_path: str, *, by_word: bool = False
) -> Column:
    """Tokenize the full text into little-endian uint32 ids. Null text yields empty bytes.

    Set `by_word` only if the tokenizer drops whitespace and uses no context across whitespace or
    letter-to-punctuation boundaries. Each distinct word is then encoded once, which is much faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_encoder = SegmentEncoder(_word_bounds(), partial(_encode_words, tokenizer))
        for texts in batches:
            for rows in slices_by_size(texts, SLICE_BYTES):
                batch = texts[rows].fill_null("")
                encoded = (
                    unflatten_bytes(*word_encoder(batch))
                    if by_word
                    else _encode_texts(tokenizer, batch)
                )
                yield encoded.cast(pa.binary())

    return tokenize(F.make_valid_utf8(text))


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_ids(tokenizer, text).tobytes() for text in python_values(texts)], pa.binary()
    )


def _word_bounds() -> np.ndarray:
    """Return a mask of byte pairs whose second byte is whitespace, or punctuation after a letter."""
    separable = np.zeros((256, 256), bool)
    separable[:, list(whitespace.encode())] = True
    separable[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION))] = True
    return separable.ravel()


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Encode words in batches, falling back to one call per word if the separator is ambiguous."""
    separator_ids = _ids(tokenizer, _WORD_SEPARATOR)
    for batch in batched(words, _WORDS_PER_CALL):
        ids = _ids(tokenizer, _WORD_SEPARATOR.join(["", *batch, ""]))
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(ends) == len(batch) + 1:
            yield from python_values(
                unflatten_bytes(np.delete(ids, ends), ends - np.arange(len(ends)))
            )
        else:
            yield from (_ids(tokenizer, word).tobytes() for word in batch)
