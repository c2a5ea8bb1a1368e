import re
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    get_physical_plan,
    generate_prose,
    read_sample_table,
)
from tests.support import make_df, collect_sorted
from wattgale.llm import queries
from wattgale.llm.quality_classifier import (
    STATISTICS,
    QualityModel,
    TrainingConfig,
    _with_statistics,
)
from wattgale.llm.rule_ensemble import Condition, fit_rules, fit_lasso_logistic


def example(number: int) -> str:
    """Generate a sample text, deliberately corrupted when `number` is odd."""
    text = generate_prose(number, 40 + number % 50)
    return [text, text.replace(" ", "### "), text, text.upper()][number % 4]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id BIGINT, quality INT", rows)


def test_statistics_match_reference_implementation(spark):
    def reference_statistics(text: str) -> dict[str, float]:
        words = [word.decode() for word in text.encode().split()]
        lines = [line for line in text.split("\n") if line]
        per_word = {
            "chars_per_word": len(text),
            "symbols_per_word": sum(char in "#*$%&|<>" for char in text),
            "capitals_per_word": sum(
                unicodedata.category(char) == "Lu" for char in text
            ),
            "digits_per_word": sum(char in "0123456789" for char in text),
            "exclamations_per_word": text.count("!") + text.count("?"),
            "stops_per_word": sum(word[-1] in ".。" for word in words),
            "distinct_word_share": len(
                {(word, i // 100) for i, word in enumerate(words)}
            ),
            "distinct_triple_share": len(
                {tuple(words[i : i + 3]) for i in range(len(words))}
            ),
        }
        per_line = {
            "words_per_line": len(words),
            "distinct_line_share": len(set(lines)),
        }
        ratio_groups = [
            (per_word, len(words)),
            (per_line, len(lines)),
            ({"words": len(words)}, 1),
        ]
        return {
            name: count / max(denominator, 1)
            for counts, denominator in ratio_groups
            for name, count in counts.items()
        }

    texts = [
        *EDGE_CASE_TEXTS,
        *map(example, range(8)),
        "Buy now!!! 50% off?\n" * 3 + "v1.2 終わり。 <End>.",
        generate_prose(0, 350),
    ]
    rows_by_id = collect_by_id(
        _with_statistics(documents(spark, texts), "found", "text", list(STATISTICS))
    )
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id]["found"] == pytest.approx(
            reference_statistics(text or "")
        ), text


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(0), 0.01
    features = (rng.random((2000, 30)) < 0.4).astype(np.float32)
    labels = (rng.logistic(size=2000) < 3 * features[:, 0] - 2 * features[:, 1]).astype(
        float
    )
    intercept, weights = fit_lasso_logistic(features, labels, penalty)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / len(residuals)
    assert abs(residuals.mean()) < 1e-3 and np.abs(gradient).max() < penalty + 1e-3
    np.testing.assert_allclose(
        gradient[weights != 0], -penalty * np.sign(weights[weights != 0]), atol=1e-3
    )
    assert weights[0] > 2 and weights[1] < -1 and np.count_nonzero(weights) < 6


def test_rule_conjunctions_learn_xor():
    features = np.random.default_rng(1).random((6000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.7)).astype(float)
    intercept, rules = fit_rules(
        features[:3000], labels[:3000], n_trees=40, max_depth=3, penalty=0.002, seed=0
    )
    margins = intercept + sum(
        weight
        * np.all(
            [
                (features[:, condition.feature] > condition.threshold)
                == condition.is_above
                for condition in conditions
            ],
            axis=0,
        )
        for conditions, weight in rules
    )
    assert ((margins > 0) == labels)[3000:].mean() > 0.95


def test_score_is_sigmoid_of_summed_rule_weights(spark):
    words_index = list(STATISTICS).index("words")
    symbols_index = list(STATISTICS).index("symbols_per_word")
    is_long = Condition(words_index, True, 2.0)
    has_no_symbols = Condition(symbols_index, False, 0.0)
    model = QualityModel(-1.0, (((is_long,), 1.0), ((is_long, has_no_symbols), 2.0)))
    actual = collect_sorted(
        model.score(documents(spark, ["a b", "a b #", "a b c"])),
        "doc_id",
        "score",
        "predicted",
    )
    assert actual == [
        (0, pytest.approx(0.26894142), 0),
        (1, 0.5, 1),
        (2, pytest.approx(0.88079708), 1),
    ]
    assert str(model).endswith("+2.000 if words > 2 and symbols_per_word <= 0")


def test_model_fit_on_capped_sample_of_dirty_data_generalises_to_unseen_texts(spark):
    docs = documents(
        spark, [*map(example, range(400)), (None, "x"), (400, None), (0, example(0))]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(400)]
    labels += [(0, 1), (2, 0), (4, None), (6, 5), (None, 1), (400, 0), (999, 1)]
    model = QualityModel.fit(
        docs.withColumn("label", lit(7)),
        make_labels_df(spark, labels),
        TrainingConfig(max_rows=200),
    )
    assert model == QualityModel.fit(
        docs.repartition(5),
        make_labels_df(spark, labels[::-1]),
        TrainingConfig(max_rows=200),
    )
    assert 0 < len(model.rules) < 20

    unseen_df = documents(
        spark,
        [(doc_id, example(doc_id)) for doc_id in range(500, 540)]
        + [(540, generate_prose(0, 50_000))],
    )
    assert collect_sorted(model.score(unseen_df), "doc_id", "predicted") == [
        (n, 1 - n % 2) for n in range(500, 541)
    ]
    blank_df = documents(spark, [(1, None), (1, None), (None, "")])
    blank_df = blank_df.withColumns({"score": lit("old"), "_statistics": lit(7)})
    [(score, passthrough_value)] = set(
        collect_sorted(model.score(blank_df), "score", "_statistics")
    )
    assert 0 <= score <= 1 and passthrough_value == 7
    assert model.score(documents(spark, [])).isEmpty()


def test_long_text_is_not_misclassified_as_repetitive(spark):
    texts = [
        generate_prose(seed, 30) * 5 if seed % 2 else generate_prose(seed, 150)
        for seed in range(100)
    ]
    model = QualityModel.fit(
        documents(spark, texts),
        make_labels_df(spark, [(n, 1 - n % 2) for n in range(100)]),
    )
    unseen_df = documents(
        spark, [generate_prose(0, 150_000), generate_prose(200, 30) * 5]
    )
    assert collect_sorted(model.score(unseen_df), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_is_constant_for_degenerate_training_data(spark, marks, score):
    docs = documents(spark, ["same", "same"])
    assert (
        collect_sorted(
            QualityModel.fit(docs, make_labels_df(spark, marks)).score(docs), "score"
        )
        == [(pytest.approx(score),)] * 2
    )


def test_query_scores_natively_and_is_accurate_on_held_out_labels(spark, data_dir):
    result = queries.quality_scores(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    predictions = collect_by_id(result)
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        row
        for row in read_sample_table(data_dir, "labels")
        if row["quality"] in (0, 1) and predictions[row["doc_id"]]["held_out"]
    ]
    assert sum(
        predictions[row["doc_id"]]["predicted"] == row["quality"]
        for row in held_out_labels
    ) >= 0.95 * len(held_out_labels)
