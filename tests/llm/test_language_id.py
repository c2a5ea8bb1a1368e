import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_by_id, documents, generate_prose, read_sample_table
from tests.support import make_df, collect_sorted
from wattgale.llm import queries
from wattgale.llm.byte_network import BATCH_SIZE, PAD_ID, ByteNetwork, softmax
from wattgale.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    sample_training_windows,
)

# Synthetic languages. The first two differ only in letter order, so only the convolution filters can distinguish them.
SYLLABLES = {"xa": "abc def ghi", "xb": "cba fed ihg", "xc": "ло ми ра"}
TRAINING_CONFIG = TrainingConfig(max_rows=60, steps=150)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["xa"] * 200 + ["xb"] * 30 + ["xc"] * 5
    rows = [
        (doc_id, generate_prose(doc_id, 60, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (300, None, "xa"),
        (301, "12 34", "xd"),
        (302, "abc", None),
        (None, "abc def", "xa"),
        rows[0],
    ]
    return make_df(
        spark, "doc_id BIGINT, text STRING, lang STRING", rows + edge_case_rows
    )


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([0, 1, 1])
    trained = ByteNetwork.train(
        [b"abcabc", b"xyzxyz"], np.array([0, 1]), window=12, steps=3, seed=0
    )
    network = ByteNetwork(
        {name: values.astype(float) for name, values in trained.weights.items()}
    )
    windows = rng.permutation(256)[:36].reshape(12, 3)
    for name, gradient in network.gradients(windows, labels).items():
        direction = rng.normal(size=gradient.shape)
        losses = []
        for step in (1e-7, -1e-7):
            perturbed = ByteNetwork(
                network.weights | {name: network.weights[name] + step * direction}
            )
            losses.append(
                -np.log(softmax(perturbed.logits(windows))[np.arange(3), labels]).mean()
            )
        assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        ), name


def test_classifies_unseen_texts_in_common_and_rare_languages(spark, model):
    languages = list(SYLLABLES) * 20
    texts = [
        generate_prose(1000 + doc_id, 8, SYLLABLES[lang])
        for doc_id, lang in enumerate(languages)
    ]
    assert model.languages == ("xa", "xb", "xc")
    actual = collect_sorted(
        model.predict(documents(spark, texts)),
        "doc_id",
        "lang_pred",
        "score BETWEEN 0.5 AND 1",
    )
    assert actual == [(doc_id, lang, True) for doc_id, lang in enumerate(languages)]


def test_scores_match_reference_forward_pass(spark, model):
    weights = {
        name: values.astype(float) for name, values in model.network.weights.items()
    }

    def reference_probabilities(text: str) -> np.ndarray:
        byte_ids, logits = list(text.lower().encode()), 0
        for start in range(0, len(byte_ids), 124):
            window = (byte_ids[start:] + [PAD_ID] * 128)[:128]
            activations = [
                weights["embedding"][window[i : i + 5]].ravel() @ weights["filters"]
                for i in range(124)
            ]
            pooled = np.maximum(np.max(activations, axis=0) + weights["filter_bias"], 0)
            logits += (
                (pooled @ weights["classes"] + weights["class_bias"])
                * min(len(byte_ids) - start, 124)
                / len(byte_ids)
            )
        return np.exp(logits) / np.exp(logits).sum()

    multilingual_texts = [
        generate_prose(size, size, " ".join(SYLLABLES.values())) for size in (9, 700)
    ]
    texts = ["a", "ABC Ло", "x" * 124, "y" * 125, *multilingual_texts]
    actual = collect_sorted(
        model.predict(documents(spark, texts)), "doc_id", "lang_pred", "score"
    )
    assert actual == [
        (doc_id, model.languages[probs.argmax()], pytest.approx(probs.max(), abs=1e-5))
        for doc_id, probs in enumerate(map(reference_probabilities, texts))
    ]


def test_training_windows_are_sampled_uniformly_and_capped_by_step_count(spark):
    text = "".join(letter * 100_000 for letter in "abcdefghij")
    docs = documents(spark, [f"{text}{i}" for i in range(4)]).withColumn(
        "lang", lit("xa")
    )
    windows = [
        window
        for doc_windows in sample_training_windows(docs, TRAINING_CONFIG)[
            "windows"
        ].to_pylist()
        for window in doc_windows
    ]
    assert len(windows) == TRAINING_CONFIG.steps * BATCH_SIZE and {
        len(window) for window in windows
    } == {128}
    decile_counts = np.bincount([window[0] - ord("a") for window in windows])
    assert decile_counts / len(windows) == pytest.approx([0.1] * 10, abs=0.015)


def test_prediction_does_not_truncate_long_texts(spark, model):
    text = generate_prose(1, 50_000, SYLLABLES["xa"]) + generate_prose(
        2, 200_000, SYLLABLES["xb"]
    )
    assert collect_sorted(model.predict(documents(spark, [text])), "lang_pred") == [
        ("xb",)
    ]


def test_handles_non_alphabetic_texts_duplicates_column_collisions_and_empty_input(
    spark, model
):
    docs = documents(
        spark, [(0, None), (1, ""), (2, "12 + 3 ½ !"), (None, "ми"), (None, "ми")]
    )
    result = model.predict(docs.withColumns({"score": lit("old"), "lang": lit("xa")}))
    assert collect_sorted(result, "doc_id", "lang_pred", "score > 0") == [
        *[(None, "xc", True)] * 2,
        *((doc_id, "und", False) for doc_id in range(3)),
    ]
    assert model.predict(documents(spark, [])).isEmpty()


def test_training_is_independent_of_partitioning_and_handles_empty_input(
    spark, labelled, model
):
    retrained = LanguageModel.fit(labelled.repartition(5), TRAINING_CONFIG)
    np.testing.assert_array_equal(
        retrained.network.weights["filters"], model.network.weights["filters"]
    )
    untrained = LanguageModel.fit(labelled.limit(0))
    assert collect_sorted(
        untrained.predict(documents(spark, ["abc"])), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = collect_by_id(queries.language_id(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    labelled = [
        row
        for row in read_sample_table(data_dir, "documents")
        if row["lang"] and row["text"]
    ]
    held_out_rows = [row for row in labelled if predictions[row["doc_id"]]["held_out"]]
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out_rows
    ) >= 0.98 * len(held_out_rows)
