"""Language identification with a byte-level convolutional network that is trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays
from xxhash import xxh3_64_intdigest

from wattgale.llm.byte_network import (
    BATCH_SIZE,
    RECEPTIVE_FIELD,
    ByteNetwork,
    extract_windows,
    softmax,
)
from wattgale.llm.frames import materialise_step, uniform, with_struct_fields
from wattgale.llm.tasks import map_texts, sizes_to_offsets
from wattgale.sources.storage import scratch_scope

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
MAX_LANGUAGES = 1000

_WINDOWS_PER_BATCH = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: sample at most `max_rows` labelled documents and train on `steps` batches of random windows."""

    max_rows: int = 8000
    steps: int = 800
    seed: int = 0


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts).cast(pa.binary()).to_pylist()


def _sample_balanced(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample about `max_rows` full texts that contain a letter, balanced by language, with the sort key `turn`."""
    counts = dict(
        labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"there are more than {MAX_LANGUAGES} different language labels"
        )
    count_by_language = map_from_arrays(
        lit(list(counts)).cast("ARRAY<STRING>"), lit(list(counts.values()))
    )
    sample_key = uniform("doc_id", lit(config.seed)) * count_by_language[col("lang")]
    sample_df = labelled_df.filter(sample_key * len(counts) <= config.max_rows).select(
        "lang", "text", sample_key.alias("turn")
    )
    return sample_df.filter(col("text").rlike(r"\p{L}"))


def sample_training_windows(labelled_df: DataFrame, config: TrainingConfig) -> pa.Table:
    """Sample rows of `doc_id`, `text` and `lang`, and collect each row's `lang` and random `windows` of its full text.

    The executors sample only as many windows as training needs, so the driver receives `steps` times 8 KB regardless
    of text length. For a given seed, window positions depend only on the text.
    """
    seed = config.seed

    def sample_batch_windows(texts: pa.Array) -> pa.Array:
        def sample_windows(text: bytes) -> list[bytes]:
            n_positions = max(len(text) - WINDOW_BYTES, 0) + 1
            starts = np.random.default_rng([seed, xxh3_64_intdigest(text)]).integers(
                n_positions, size=windows_per_text
            )
            return [text[start : start + WINDOW_BYTES] for start in starts]

        return pa.array(
            map(sample_windows, _to_lowercase_bytes(texts)), pa.list_(pa.binary())
        )

    with scratch_scope(labelled_df.sparkSession):
        sample_df = materialise_step(_sample_balanced(labelled_df, config), "sample")
        windows_per_text = -(
            -config.steps * BATCH_SIZE // min(sample_df.count() or 1, config.max_rows)
        )
        windows_df = sample_df.select(
            "turn",
            "lang",
            map_texts(col("text"), sample_batch_windows, "ARRAY<BINARY>").alias(
                "windows"
            ),
        )
        return windows_df.orderBy(*windows_df.columns).limit(config.max_rows).toArrow()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and the trained network (about 20 KB)."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "lang",
    ) -> "LanguageModel":
        """Train on a bounded sample of the labelled rows whose text contains a letter. Ids are used only for sampling.

        Training is deterministic and independent of row order. If no row qualifies, the model has no languages.
        """
        labelled_df = docs_df.select(
            id_col, text_col, col(label_col).cast("STRING")
        ).toDF("doc_id", "text", "lang")
        sample = sample_training_windows(labelled_df.filter("lang IS NOT NULL"), config)
        if not sample.num_rows:
            return cls((), None)
        languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
        windows = pc.list_flatten(sample["windows"])
        row_indices = pc.list_parent_indices(sample["windows"]).to_numpy()
        network = ByteNetwork.train(
            windows.to_pylist(),
            labels[row_indices],
            WINDOW_BYTES,
            config.steps,
            config.seed,
        )
        return cls(tuple(languages.tolist()), network)

    def _probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's language probabilities: the softmax of the byte-weighted mean of its window logits.

        Windows overlap by one byte less than the widest filter, so no byte sequence is lost at a window boundary.
        """
        sizes = np.array([len(text) for text in texts])
        stride = WINDOW_BYTES - RECEPTIVE_FIELD + 1
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = sizes_to_offsets(sizes)
        n_windows = -(-sizes // stride)
        row_indices = np.repeat(np.arange(len(texts)), n_windows)
        starts = offsets[row_indices] + stride * (
            np.arange(len(row_indices)) - sizes_to_offsets(n_windows)[row_indices]
        )
        ends = offsets[row_indices + 1]
        logits = np.empty((len(row_indices), len(self.languages)))
        for batch_start in range(0, len(row_indices), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            logits[batch_slice] = self.network.logits(
                extract_windows(
                    data, starts[batch_slice], ends[batch_slice], WINDOW_BYTES
                )
            )
        weights = np.minimum(ends - starts, stride) / sizes[row_indices]
        return softmax(
            np.column_stack(
                [
                    np.bincount(row_indices, scores * weights, len(texts))
                    for scores in logits.T
                ]
            )
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
        if self.network and has_letter.any():
            probabilities = self._probabilities(
                _to_lowercase_bytes(texts.filter(has_letter))
            )
            label_indices[has_letter], scores[has_letter] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(
            label_indices
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language as `lang_pred` and its probability as `score`. Long texts are not truncated.

        A null text or one without a letter gets `und` and 0, as does every text if the model has no languages. Ties
        are broken by language name. Rows are classified independently, so duplicate rows get identical results and
        empty input gives empty output. Existing columns with the same name as an output column are overwritten.
        """
        return with_struct_fields(
            docs_df,
            map_texts(
                col(text_col),
                self._identify,
                "STRUCT<lang_pred: STRING, score: DOUBLE>",
            ),
        )
