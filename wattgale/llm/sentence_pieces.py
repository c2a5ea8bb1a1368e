"""SentencePiece encoding and decoding, using a lookup table of the corpus's distinct marker-prefixed words.

SentencePiece replaces whitespace with a marker. If no piece in a BPE model has a marker after a non-marker character,
no merge can cross the boundary before a run of markers, so a text's token ids are the concatenated ids of its words.
"""

import re
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from wattgale.llm.chunk_table import BLOCK_BYTES, ChunkTable
from wattgale.llm.frames import with_struct_fields
from wattgale.llm.tasks import WorkerSingleton, map_texts, sizes_to_offsets
from wattgale.llm.tokenizing import TokenizerFile

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Model files are protobufs. These are the field numbers of the trainer spec and its model type, and the BPE enum value.
_TRAINER_SPEC, _MODEL_TYPE, _BPE = 2, 3, 2
# Later protobuf fields override earlier ones. Appending these bytes gives the normaliser spec (3) an empty character
# map (2) and disables the dummy prefix (3) and whitespace removal (4).
_NO_NORMALISATION_SPEC = bytes([3 << 3 | 2, 6, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0])


def _get_proto_field_values(message: bytes, field_number: int) -> list[int | bytes]:
    """Return all values of one field in a serialised protobuf message."""
    values, pos = [], 0

    def read_varint() -> int:
        nonlocal pos
        value, start = 0, pos
        while pos == start or message[pos - 1] & 0x80:
            value, pos = value | (message[pos] & 0x7F) << 7 * (pos - start), pos + 1
        return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            value, pos = message[pos : pos + size], pos + size
        if field == field_number:
            values.append(value)
    return values


def is_wordwise(content: bytes) -> bool:
    """Return whether encoding word by word produces exactly the same token ids as encoding the full text.

    Unigram models do not qualify: they break near ties using cumulative scores, whose rounding depends on the
    preceding words.
    """
    processor = SentencePieceProcessor(model_proto=content)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    is_bpe = _get_proto_field_values(
        b"".join(_get_proto_field_values(content, _TRAINER_SPEC)), _MODEL_TYPE
    )[-1:] == [_BPE]
    return (
        is_bpe
        and SPACE_MARKER in pieces
        and not any(map(re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search, pieces))
    )


class SentencePieceSegmenter:
    """SentencePiece-backed `Segmenter` for a chunk table. `library` is the processor for the unmodified model."""

    def __init__(self, content: bytes):
        self.library = SentencePieceProcessor(model_proto=content)
        self.segment = SentencePieceProcessor(
            model_proto=content + _NO_NORMALISATION_SPEC
        ).encode

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Normalise the texts and split them before each run of space markers."""
        normalised = [
            self.library.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        lead_byte, middle_byte, last_byte = SPACE_MARKER.encode()
        markers = np.flatnonzero(data == lead_byte)
        markers = markers[
            (data[markers + 1] == middle_byte) & (data[markers + 2] == last_byte)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            markers[np.diff(markers, prepend=-np.inf) > len(SPACE_MARKER.encode())]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets).astype(np.int32), words
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Lists and ids must be non-null."""
        values = ids.flatten().to_numpy()
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy()).tolist()
        texts = [
            self.library.decode(values[start:stop].tolist())
            for start, stop in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())


def _add_prefix_suffix_ids(
    ids: pa.ListArray, prefix: list[int], suffix: list[int]
) -> pa.ListArray:
    """Prepend `prefix` and append `suffix` to each list of token ids."""
    values = ids.flatten().to_numpy()
    offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
    special_ids = prefix + suffix
    positions = np.repeat(
        np.column_stack([offsets[:-1], offsets[1:]]), [len(prefix), len(suffix)], axis=1
    )
    values = np.insert(
        values, positions.ravel(), np.tile(np.array(special_ids, np.int32), len(ids))
    )
    return pa.ListArray.from_arrays(
        (offsets + len(special_ids) * np.arange(len(offsets))).astype(np.int32), values
    )


class PieceTokenizer:
    """Tokenizer that matches the SentencePiece library's output for a `.model` file, with sampling disabled.

    Encoding scans `docs` twice, so it should be materialised. If the model's pieces can span space markers, no lookup
    table is built and each text is encoded in full within its partition.

    Null text is treated as empty and encodes to just the requested BOS and EOS ids. Long texts and words are not
    truncated. Duplicate rows get identical results, and empty input produces empty output. Existing columns with the
    same name as an output are overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        add_bos: bool = False,
        add_eos: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ):
        model_file = TokenizerFile(path)
        processor = SentencePieceProcessor(model_proto=model_file.content)
        self._frame = [processor.bos_id()] * add_bos, [processor.eos_id()] * add_eos
        if [-1] in self._frame:
            raise ValueError(f"{path} lacks the begin or end id that was asked for")
        self.is_wordwise = is_wordwise(model_file.content)
        self._model = WorkerSingleton(spark, SentencePieceSegmenter, model_file.content)
        self._vocabulary_size = model_file.vocabulary_size
        self._block_bytes = block_bytes

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode `text_col` and add the token ids as an `ids` column."""
        return docs.withColumn(
            "ids", self._encoded(docs, text_col, lambda ids: ids, "ARRAY<INT>")
        )

    def decode(self, df: DataFrame, ids_col: str = "ids") -> DataFrame:
        """Add a `decoded` column. Null lists decode to empty strings, null ids are skipped, and unknown ids raise."""
        model = self._model

        def decode_batch(ids: pa.Array) -> pa.Array:
            return model.get().decode(ids)

        ids = array_compact(coalesce(col(ids_col), array())).cast("ARRAY<INT>")
        return df.withColumn(
            "decoded", arrow_udf(decode_batch, "STRING").asNondeterministic()(ids)
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and decode in one step, adding `ids` and `decoded` columns."""
        model = self._model

        def add_decoded(ids: pa.ListArray) -> pa.StructArray:
            return pa.StructArray.from_arrays(
                [ids, model.get().decode(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            docs,
            self._encoded(
                docs, text_col, add_decoded, "STRUCT<ids: ARRAY<INT>, decoded: STRING>"
            ),
        )

    def _encoded(
        self,
        docs: DataFrame,
        text_col: str,
        postprocess: Callable[[pa.ListArray], pa.Array],
        return_type: str,
    ) -> Column:
        model, special_ids = self._model, self._frame

        def build_output(ids: pa.ListArray) -> pa.Array:
            return postprocess(_add_prefix_suffix_ids(ids, *special_ids))

        def encode_full_texts(texts: pa.Array) -> pa.Array:
            return build_output(
                pa.array(
                    map(model.get().library.encode, texts.to_pylist()),
                    pa.list_(pa.int32()),
                )
            )

        if not self.is_wordwise:
            return map_texts(col(text_col), encode_full_texts, return_type)
        table = ChunkTable.build(
            docs, text_col, model, self._vocabulary_size, self._block_bytes
        )
        return table.encode(col(text_col), build_output, return_type)
