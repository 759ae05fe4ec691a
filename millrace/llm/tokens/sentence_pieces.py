"""Encode text to SentencePiece token ids and decode ids back to text.

Both are narrow transformations with no shuffle. The `sentencepiece` package only loads the model
and applies its normalisation; `viterbi` does the segmentation. The model file is read on the driver
and shipped in the UDF closure, so executors need no local copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.functions.columns import evaluate_once
from millrace.llm.common.arrays import (
    unflatten_bytes,
    flatten_to_bytes,
    python_values,
    slices_by_size,
    slices_by_count,
)
from millrace.llm.tokens.segments import (
    ID_TYPE,
    SLICE_BYTES,
    SegmentEncoder,
    byte_pairs,
)
from millrace.llm.tokens.viterbi import StreamingViterbi

_SPACE_MARK = "▁"
_DECODE_BATCH_SIZE = 512


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    text: str = "text",
    output: str = "ids",
    round_trip: str | None = None,
) -> DataFrame:
    """Add an `output` column with the token ids of each full text, without BOS or EOS tokens.

    Null text yields null and empty text yields an empty array. Out-of-vocabulary characters use
    byte fallback if the model supports it, and the unknown id otherwise. User-defined symbols take
    no precedence over other pieces. If set, `round_trip` names an extra column that flags whether
    the ids decode to exactly the input text. Rows are encoded independently, including duplicates,
    and existing columns with the same names are replaced.
    """
    model_bytes = Path(model_path).read_bytes()

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        encoder = _Encoder(model)
        decoder = round_trip and _Decoder(model)
        for texts in batches:
            for rows in slices_by_size(texts, SLICE_BYTES):
                ids = encoder.encode(texts[rows])
                decoded = decoder.decode(ids) if decoder else texts[rows]
                is_lossless = pc.equal(decoded, texts[rows]).fill_null(True)
                yield pa.StructArray.from_arrays(
                    [ids, is_lossless], ["ids", "round_trip"]
                )

    encoded_df = docs.withColumn(output, evaluate_once(encode(F.make_valid_utf8(text))))
    output_cols = {"ids": output, "round_trip": round_trip}
    return encoded_df.withColumns(
        {name: F.col(output)[field] for field, name in output_cols.items() if name}
    )


def decode_pieces(
    docs: DataFrame, model_path: str, *, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Add an `output` column with the text decoded from each array of token ids.

    The result is the original text as normalised by the model; SentencePiece's whitespace marker,
    U+2581, decodes to a space. A null array yields null. Control ids are dropped, null and
    out-of-range ids are treated as unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    model_bytes = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(SentencePieceProcessor(model_proto=model_bytes))
        for id_lists in batches:
            for rows in slices_by_count(len(id_lists), _DECODE_BATCH_SIZE):
                yield decoder.decode(id_lists[rows])

    return docs.withColumn(output, decode(F.col(ids)))


def _parse_byte_piece(piece: str) -> int:
    """Return the value of a byte piece such as `<0x0A>`."""
    return int(piece[1:-1], 16)


class _Vocabulary:
    """Maps a model's pieces to token ids and encodes segments with a Viterbi search."""

    def __init__(self, model: SentencePieceProcessor):
        self._unknown = _id_to_bytes(model.unk_id())
        self._ids, self._byte_ids, scores = {}, {}, {}
        for token_id in range(len(model)):
            piece = model.IdToPiece(token_id)
            if model.IsByte(token_id):
                self._byte_ids[_parse_byte_piece(piece)] = _id_to_bytes(token_id)
            elif not (
                model.IsControl(token_id)
                or model.IsUnknown(token_id)
                or model.IsUnused(token_id)
            ):
                self._ids[piece], scores[piece] = _id_to_bytes(
                    token_id
                ), model.GetScore(token_id)
        self.pieces = list(scores)
        # BPE models store integer merge ranks, whereas unigram models store log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._search = StreamingViterbi(scores, merged=is_bpe)

    def encode(self, segments: list[str]) -> Iterator[bytes]:
        get_id = self._ids.get
        fall_back = self._fall_back
        tokenize = self._search.pieces
        for segment in segments:
            yield b"".join(
                [get_id(piece) or fall_back(piece) for piece in tokenize(segment)]
            )

    def _fall_back(self, character: str) -> bytes:
        if not self._byte_ids:
            return self._unknown
        return b"".join(self._byte_ids[byte] for byte in character.encode())


class _Encoder:
    def __init__(self, model: SentencePieceProcessor):
        vocabulary = _Vocabulary(model)
        self._normalize = model.normalize
        self._segments = SegmentEncoder(
            _separable_byte_pairs(vocabulary.pieces), vocabulary.encode
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can span and encode each distinct segment once."""
        normalized = [
            self._normalize(text) if text else "" for text in python_values(texts)
        ]
        ids, offsets = self._segments(pa.array(normalized, pa.large_string()))
        return pa.ListArray.from_arrays(
            offsets, ids.astype(np.int32), mask=texts.is_null()
        )


class _Decoder:
    def __init__(self, model: SentencePieceProcessor):
        def decode_token(token_id: int) -> bytes:
            piece = model.IdToPiece(token_id)
            if model.IsByte(token_id):
                return bytes([_parse_byte_piece(piece)])
            if model.IsControl(token_id) or model.IsUnknown(token_id):
                return model.decode([token_id]).encode()
            return piece.replace(_SPACE_MARK, " ").encode()

        self._surfaces = pa.array(
            map(decode_token, range(len(model))), pa.large_binary()
        )
        self._unknown = model.unk_id()
        self._added_prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        row_offsets = id_lists.offsets.to_numpy()
        ids = (
            id_lists.values[row_offsets[0] : row_offsets[-1]]
            .fill_null(self._unknown)
            .to_numpy()
        )
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, byte_offsets = flatten_to_bytes(self._surfaces.take(ids))
        raw_texts = python_values(
            unflatten_bytes(data, byte_offsets[row_offsets - row_offsets[0]])
        )
        texts = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in raw_texts
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_TYPE.itemsize, "little")


def _separable_byte_pairs(pieces: list[str]) -> np.ndarray:
    """Return a mask of byte pairs that occur in no piece and whose second byte starts a character."""
    data, offsets = flatten_to_bytes(pa.array(pieces))
    separable = np.arange(1 << 16) & 0xC0 != 0x80
    separable[np.delete(byte_pairs(data), offsets[1:-1] - 1)] = False
    return separable
