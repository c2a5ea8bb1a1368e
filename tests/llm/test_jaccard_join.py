import random
import re
from collections import Counter
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    perturb_text,
    generate_prose,
    setting,
)
from tests.support import assert_same_rows, make_df, collect_sorted
from wattgale.llm import queries, sql
from wattgale.llm.circles import build_candidate_tiles
from wattgale.llm.components import find_local_roots, find_component_roots
from wattgale.llm.jaccard_join import JaccardJoin
from wattgale.llm.private_subsets import count_private_subsets
from wattgale.llm.segment_index import SegmentIndex
from wattgale.llm.shingles import compute_shingle_hash_sets, iter_segment_entries
from wattgale.llm.verification import MatchVerifier


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(
    texts: list[str | None], width: int = 5, percent: int = 75
) -> list[tuple[int, int, float]]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    return [
        (left, right, len(left_set & right_set) / len(left_set | right_set))
        for (left, left_set), (right, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if not left_set.isdisjoint(right_set)
        and 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    ]


def label_components(n_nodes: int, edges: list[tuple]) -> list[int]:
    labels = list(range(n_nodes))
    for left, right, *_ in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def brute_force_components(
    texts: list[str | None], width: int = 5, percent: int = 75
) -> list[tuple]:
    labels = label_components(len(texts), brute_force_links(texts, width, percent))
    return [
        (doc_id, len(get_shingles(text, width)), labels[doc_id])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("percent", [50, 75, 90])
def test_pairs_match_brute_force_near_threshold_across_set_sizes(spark, percent):
    word_ids, texts = count(), []
    for size in [*range(1, 70), 127, 128, 170, 171, 255, 256, 341, 1000]:
        min_overlap = -(-size * percent // 100)
        max_swaps = size * (100 - percent) // (100 + percent)
        for n_shared, n_added in (
            (min_overlap, 0),
            (min_overlap - 1, 0),
            (size - max_swaps, max_swaps),
            (size - max_swaps - 1, max_swaps + 1),
        ):
            words = [f"w{next(word_ids)}" for _ in range(size + n_added)]
            texts += [
                " ".join(words[:size]),
                "\t" + " ".join(words[:n_shared] + words[size:]),
            ]
    join = JaccardJoin(documents(spark, texts), width=1, percent=percent)
    assert collect_sorted(join.pairs()) == brute_force_links(texts, 1, percent)


def test_multi_block_cluster_with_outliers_and_chains_matches_brute_force(spark):
    base = generate_prose(0, 150)
    chain = [generate_prose(1, 200)]
    for seed in range(25):
        chain.append(perturb_text(chain[-1], seed, 3))
    near_duplicates = [perturb_text(base, seed, seed % 9) for seed in range(180)]
    supersets = [f"{base} {generate_prose(seed, seed)}" for seed in range(10, 130, 6)]
    others = [
        "Two  words",
        "two WORDS",
        "É",
        "é",
        *(generate_prose(seed, 80) for seed in range(200, 240)),
    ]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, *chain, *supersets, *others]
    random.Random(0).shuffle(texts)
    join = JaccardJoin(documents(spark, texts), block_bytes=40_000)
    assert collect_sorted(join.components()) == brute_force_components(texts)
    coalesced_texts = [text or "" for text in texts]
    assert collect_sorted(join.copies()) == [
        (doc_id, coalesced_texts.index(text))
        for doc_id, text in enumerate(coalesced_texts)
    ]
    canonical_ids = {texts.index(text) for text in texts}
    assert collect_sorted(join.pairs()) == [
        pair for pair in brute_force_links(texts) if set(pair[:2]) <= canonical_ids
    ]


@pytest.fixture
def shipped(monkeypatch) -> list[tuple[int, int]]:
    """Record the number of sets sent to tiles and the total payload bytes for each verification pass."""
    pass_stats = []
    original_filled = MatchVerifier._filled

    def filled_spy(tiles, payloads):
        pass_stats.append(
            tuple(
                original_filled(tiles, payloads)
                .selectExpr("count(block)", "nvl(sum(length(data)), 0)")
                .first()
            )
        )
        return original_filled(tiles, payloads)

    monkeypatch.setattr(MatchVerifier, "_filled", staticmethod(filled_spy))
    return pass_stats


def generate_templated_texts(n_texts: int, n_values: int) -> list[str]:
    """Generate 200-word texts from a template with seven slots, each taking one of `n_values` values.

    Two texts are near-duplicates if they agree in at least two slots.
    """
    rng = random.Random(n_values)
    words = generate_prose(0, 200).split()
    slots = range(37, 200, 25)
    return [
        " ".join(
            f"v{rng.randrange(n_values)}" if i in slots else word
            for i, word in enumerate(words)
        )
        for _ in range(n_texts)
    ]


def test_near_duplicates_are_compared_a_bounded_number_of_times(spark, shipped):
    texts = [
        perturb_text(generate_prose(0, 200), seed, 1) + f" stamp{seed}"
        for seed in range(1000)
    ]
    join = JaccardJoin(documents(spark, texts), block_bytes=40_000)
    assert collect_sorted(join.components(), "component_id") == [(0,)] * 1000
    assert sum(n_sets for n_sets, _ in shipped) < 2 * len(texts)


def test_finds_matches_in_templated_texts_without_comparing_all_pairs(spark, shipped):
    texts = generate_templated_texts(600, 10**9)
    texts += [
        perturb_text(texts[5], 0, 1),
        perturb_text(texts[6], 0, 2),
        " ".join(texts[7].split()[:160]),
        generate_prose(0, 200),
    ]
    join = JaccardJoin(
        documents(spark, texts), block_bytes=60_000, max_broadcast_rows=0
    )
    assert collect_sorted(join.components()) == brute_force_components(texts)
    assert sum(n_sets for n_sets, _ in shipped) < 4 * len(texts)


def test_sparse_cluster_is_connected_iteratively_with_delta_encoded_payloads(
    spark, shipped
):
    texts = generate_templated_texts(600, 15)
    join = JaccardJoin(documents(spark, texts), block_bytes=60_000)
    assert collect_sorted(join.components()) == brute_force_components(texts)
    (_, first_pass_bytes), *later_passes = shipped
    assert (
        sum(n_sets for n_sets, _ in later_passes) < 5 * len(texts)
        and sum(size for _, size in later_passes) < first_pass_bytes
    )


def test_finds_all_components_in_large_group_with_few_matches(spark):
    texts = generate_templated_texts(300, 70)
    join = JaccardJoin(documents(spark, texts), block_bytes=60_000)
    assert collect_sorted(join.components()) == brute_force_components(texts)


def test_template_with_recurring_values_avoids_comparing_all_block_pairs(
    spark, shipped
):
    texts = generate_templated_texts(500, 250)
    texts += [
        perturb_text(texts[5], 0, 2),
        " ".join(texts[7].split()[:160]),
        f"{texts[8]} {generate_prose(1, 50)}",
    ]
    join = JaccardJoin(documents(spark, texts), block_bytes=30_000)
    expected = brute_force_components(texts)
    assert (
        collect_sorted(join.components()) == expected
        and sum(doc_id != root for doc_id, _, root in expected) > 20
    )
    assert sum(n_sets for n_sets, _ in shipped) < 13 * len(texts)


@pytest.mark.parametrize("block_bytes", [6, 200])
def test_matching_separated_sets_always_share_a_candidate_tile(spark, block_bytes):
    rng, sets, rows = random.Random(3), {}, []
    for set_id in range(600):
        values = [(slot, int(rng.paretovariate(0.25)) % 300) for slot in range(4)]
        extras = [
            1000 * value + 10 * slot + part
            for slot, value in values
            for part in range(2)
        ]
        sets[set_id] = {*range(-rng.randrange(22, 26), 0), *extras}
        rows.append(
            (
                set_id,
                set_id % 2,
                1,
                len(sets[set_id]),
                extras,
                2.0 if set_id % 7 == 0 else 50.0,
            )
        )
    schema = "set_id BIGINT, hub BIGINT, weight INT, n_shingles BIGINT, extras ARRAY<BIGINT>, n_blocks DOUBLE"
    separated_df, tiles_df = build_candidate_tiles(
        make_df(spark, schema, rows), 75, block_bytes
    )
    blocks_by_set = {
        set_id: set() for (set_id,) in collect_sorted(separated_df, "set_id")
    }
    for set_id, block in collect_sorted(tiles_df, "set_id", "block"):
        blocks_by_set[set_id].add(block)
    matching_pairs = [
        (left, right)
        for left, right in combinations(blocks_by_set, 2)
        if left % 2 == right % 2
        and 4 * len(sets[left] & sets[right]) >= 3 * len(sets[left] | sets[right])
    ]
    assert matching_pairs and all(
        blocks_by_set[left] & blocks_by_set[right] for left, right in matching_pairs
    )
    assert all(
        len(blocks) < 2 for set_id, blocks in blocks_by_set.items() if set_id % 7 == 0
    )
    assert (
        max(
            Counter(
                block for blocks in blocks_by_set.values() for block in blocks
            ).values()
        )
        <= block_bytes
    )


def test_private_subset_counts_across_blocks_and_tasks_match_in_memory_counts(spark):
    texts = [
        f"{generate_prose(0, seed % 50)} {generate_prose(seed % 170, seed % 90)}"
        for seed in range(200)
    ] + ["", " ", "a", "a"]
    bands = [
        np.column_stack([entries["row"], entries["signature"]])[
            entries["segment"] >= 0
        ].tolist()
        for entries in iter_segment_entries(pa.array(texts), 5, 75, deletions=False)
    ]
    signature_counts = Counter(signature for band in bands for _, signature in band)
    own_band_counts, lower_band_counts = (
        Counter(row for row, signature in band if signature_counts[signature] == 1)
        for band in bands
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        actual = collect_sorted(
            count_private_subsets(
                documents(spark, texts).coalesce(3), 5, 75, 2**32, block_subsets=700
            )
        )
    assert actual == [
        (row, len(get_shingles(text, 5)), own_band_counts[row], lower_band_counts[row])
        for row, text in enumerate(texts)
    ]


def test_exact_duplicates_are_shingled_once_and_ties_break_by_sort_order(
    spark, monkeypatch
):
    screened_counts = []
    original_screen = SegmentIndex.screen
    monkeypatch.setattr(
        SegmentIndex,
        "screen",
        lambda *args: screened_counts.append(args[1].count()) or original_screen(*args),
    )
    rows = [(1, "same words", source) for source in "cab"] + [
        (doc_id, "same words", "a") for doc_id in range(2, 50)
    ]
    join = JaccardJoin(
        make_df(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    )
    assert collect_sorted(join.drop_near_duplicates()) == [
        (1, "same words", "a")
    ] and screened_counts == [3]


def test_shared_passage_alone_does_not_generate_candidates(spark):
    passage = generate_prose(0, 100)
    index = SegmentIndex(5, 75)
    mostly_unique = [f"{passage} {generate_prose(seed, 2000)}" for seed in range(1, 10)]
    half_unique = [f"{passage} {generate_prose(seed, 100)}" for seed in range(10, 60)]
    assert (
        collect_sorted(index.screen(documents(spark, mostly_unique)), "is_alone")
        == [(True,)] * 9
    )
    texts_df = documents(spark, [*half_unique, f"{half_unique[0]} more"]).toDF(
        "set_id", "text"
    )
    assert collect_sorted(index.matches(texts_df).select("set_id").distinct()) == [
        (0,),
        (50,),
    ]


def test_finds_match_when_all_shingles_hash_to_one_segment(spark):
    words = [f"w{i}" for i in range(1000)]
    hashes, _ = compute_shingle_hash_sets(pa.array(words), 1)
    same_segment_words = [
        word for word, value in zip(words, hashes) if value >> 59 == 0
    ][:12]
    texts = [" ".join(same_segment_words), " ".join(same_segment_words[:9])]
    assert set(
        next(iter_segment_entries(pa.array(texts), 1, 75, deletions=False))[
            "all_levels"
        ]
    ) == {2}
    assert collect_sorted(JaccardJoin(documents(spark, texts), width=1).pairs()) == [
        (0, 1, 0.75)
    ]


def test_handles_nulls_duplicate_ids_long_texts_and_column_collisions(spark):
    long_text = generate_prose(0, 60_000)
    short_text = generate_prose(1, 60)
    rows = [
        (9, long_text),
        (8, perturb_text(long_text, 0, 900)),
        (7, perturb_text(long_text, 1, 9000)),
        (None, short_text),
        (5, short_text),
        (5, short_text),
    ]
    rows += [(5, "another text"), (1, None), (2, None), (3, " "), (None, "alone")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["set_id", "row_key", "_row_key", "count"], lit(0))
    )
    join = JaccardJoin(docs)
    assert collect_sorted(join.components(), "doc_id", "component_id") == [
        *[(None, None), (None, 5), (1, 1), (2, 2), (3, 3)],
        *[(5, 5), (5, 5), (5, 5), (7, 7), (8, 8), (9, 8)],
    ]
    deduplicated_df = join.drop_near_duplicates()
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (5,),
        (5,),
        (7,),
        (8,),
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().isEmpty()
        and join.pairs().isEmpty()
        and join.drop_near_duplicates().isEmpty()
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(40)] + [
        (node, 99) for node in range(50, 99)
    ]
    edges += [tuple(sorted(rng.sample(range(100, 300), 2))) for _ in range(150)]
    expected = label_components(300, edges)
    assert find_local_roots(300, *np.array(edges).T).tolist() == expected
    roots_df = find_component_roots(make_df(spark, "parent BIGINT, node BIGINT", edges))
    assert collect_sorted(roots_df) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.jaccard_components(spark, data_dir).toArrow()
    assert_same_rows(result, run_corpus_sql(sql.NEAR_DUPLICATE_GROUPS, data_dir))
