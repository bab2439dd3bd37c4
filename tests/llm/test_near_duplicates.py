"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from rillwork.llm.components import connected_components
from rillwork.llm.hyperminhash import band_keys, estimate_jaccard, compute_sketches
from rillwork.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_groups,
)
from rillwork.llm.queries import near_duplicate_components
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, shingle_size=5, threshold_percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }

    def is_near_duplicate(a, b):
        smaller, larger = sorted([shingles[a], shingles[b]], key=len)
        if not smaller or 100 * len(smaller) < threshold_percent * len(larger):
            return False
        n_shared = len(smaller & larger)
        return 100 * n_shared >= threshold_percent * (
            len(smaller) + len(larger) - n_shared
        )

    roots = find_component_roots(
        shingles,
        (pair for pair in combinations(shingles, 2) if is_near_duplicate(*pair)),
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def perturb_text(text, rng, n_changes):
    words = split_words(text)
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"x{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [8, 200, 40_000])
def test_jaccard_estimates_and_band_collision_rates_are_unbiased(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, (60, size), np.uint64)
    left = compute_sketches(hashes[:, : size * 7 // 8])
    right = compute_sketches(hashes[:, size // 8 :])
    sizes = np.full(60, size * 7 // 8)
    assert estimate_jaccard(left, right, sizes, sizes).mean() == pytest.approx(
        0.75, abs=0.015
    )
    assert estimate_jaccard(left, right[::-1], sizes, sizes).mean() < 0.001
    assert (band_keys(left) == band_keys(right)).mean() == pytest.approx(
        0.75**4, abs=0.03
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(400, 999)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(table(spark, edges, "a bigint, b bigint"))
    assert_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("block_shingles", [10**6, 15_000, 2000])
def test_skewed_buckets_miss_no_near_duplicates(spark, block_shingles):
    rng = random.Random(2)
    passage = generate_prose("passage", 84)
    base_text = generate_prose("base", 150)
    words = split_words(generate_prose("sliding", 400))
    texts = [
        *(
            f"{passage} {generate_prose(seed, rng.randint(9, 45))}"
            for seed in range(150)
        ),
        *(perturb_text(base_text, rng, rng.randint(2, 5)) for _ in range(150)),
        *(" ".join(words[start : start + 74]) for start in range(0, 200, 10)),
        *[base_text] * 30,
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), block_shingles=block_shingles
    )
    assert_rows(
        groups_df.drop("document"), brute_force_near_duplicates(dict(enumerate(texts)))
    )


def test_threshold_boundary_and_edge_case_texts_with_salted_joins(wary_spark):
    long_text = generate_prose("long", 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é B",
        long_text,
        long_text + " more",
    ]
    for i in range(60):
        words = split_words(generate_prose(i, 4 + 4 * (i + 1)))
        texts += [" ".join(words), "\n".join(words[: 4 + 3 * (i + 1) - i % 2])]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(make_corpus(wary_spark, texts))
    )
    assert_rows(
        groups_df.drop("document"), brute_force_near_duplicates(dict(enumerate(texts)))
    )


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(3)
    texts = [
        perturb_text(generate_prose(i % 20, 60), rng, rng.randint(0, 6))
        for i in range(60)
    ]
    groups_df = near_duplicate_groups(
        make_corpus(spark, texts), Similarity(3, 65)
    ).drop("document")
    assert_rows(groups_df, brute_force_near_duplicates(dict(enumerate(texts)), 3, 65))


def test_handles_null_and_duplicate_ids(spark):
    text_a = generate_prose("a", 50)
    text_b = generate_prose("b", 50)
    rows = [
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:3], *rows[-2:]])


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    assert_rows(
        near_duplicate_components(spark, sample_dir),
        brute_force_near_duplicates(sample_texts),
    )
