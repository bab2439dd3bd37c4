"""Tests that source mixing meets its targets, both overall and in every prefix of the output."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rillwork.llm.corpus import read_corpus_table
from rillwork.llm.mixing import (
    document_sizes,
    golden_stride,
    plan_source_mix,
    select_mixed_documents,
)
from rillwork.llm.queries import assign_cyclic_weights, source_mix_usage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_tuples

WEIGHT_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while unassigned := [source for source in weights if source not in targets]:
        shares = {
            s: remaining * weights[s] / sum(weights[other] for other in unassigned)
            for s in unassigned
        }
        capped = {s: 3 * sizes[s] for s in unassigned if shares[s] > 3 * sizes[s]}
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["Zebra"] * 60 + ["é"] * 45 + ["rare"] * 2 + [None] * 30
    rows = [
        (doc_id, "w " * rng.randint(0, 90), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(1000 + i, text, None, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, (None, "w " * 20_000, "en", "hot"), (2000, None, "en", "wordless")]


@pytest.mark.parametrize("n_slots", [1, 2, 10, 1000, 30_030, 2**17])
def test_golden_stride_yields_low_discrepancy_permutation(n_slots):
    points = np.arange(n_slots) * golden_stride(n_slots) % n_slots
    assert len(set(points.tolist())) == n_slots
    in_range = (points >= n_slots // 5) & (points < n_slots // 2)
    discrepancy = in_range.cumsum() - in_range.mean() * np.arange(1, n_slots + 1)
    assert np.abs(discrepancy).max() <= 1 + math.log(n_slots) / 2


def test_blocks_meet_targets_in_every_prefix(wary_spark, skewed_rows):
    sizes_df = document_sizes(
        with_conflicting_columns(make_corpus(wary_spark, skewed_rows + skewed_rows[:9]))
    )
    mix = plan_source_mix(sizes_df, assign_cyclic_weights(sizes_df), block_tokens=32)
    source_sizes = Counter()
    for _, text, _, source in skewed_rows:
        source_sizes[source] += len(split_words(text))
    weights = {"Zebra": 1, "hot": 2, "rare": 3, "wordless": 1, "é": 2, None: 3}
    targets = compute_redistributed_targets(source_sizes, weights)
    assert dict(
        collect_tuples(mix.documents.select("source", "target"))
    ) == pytest.approx(targets)

    blocks = defaultdict(list)
    sampled_tokens = Counter()
    position_counts = Counter()
    for piece in mix.pieces.orderBy("slot", "block_offset").collect():
        assert piece.block_offset == sum(
            previous.length for previous in blocks[piece.slot]
        )
        assert (
            0 <= piece.start < piece.start + piece.length <= piece.size
            and piece.epoch < 3
        )
        blocks[piece.slot].append(piece)
        sampled_tokens[piece.source] += piece.length
        position_counts.update(
            (piece.doc_id, piece.epoch, piece.start + i) for i in range(piece.length)
        )
    assert (
        list(blocks) == list(range(len(blocks))) and max(position_counts.values()) == 1
    )
    assert all(
        abs(sampled_tokens[source] - target) <= 0.5
        for source, target in targets.items()
    )
    assert sum(sum(p.length for p in block) != 32 for block in blocks.values()) <= len(
        sampled_tokens
    )
    for source in sampled_tokens:
        mask = np.array(
            [{piece.source for piece in block} == {source} for block in blocks.values()]
        )
        assert mask.sum() == math.ceil(sampled_tokens[source] / 32)
        assert (
            np.abs(mask.cumsum() - mask.mean() * np.arange(1, len(mask) + 1)).max() < 4
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, skewed_rows):
    def collect_plan(session, partitions, seed):
        sizes_df = document_sizes(make_corpus(session, skewed_rows, partitions))
        return set(
            plan_source_mix(
                sizes_df, assign_cyclic_weights(sizes_df), seed=seed
            ).pieces.collect()
        )

    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    assert (
        collect_plan(spark, 5, 0)
        == collect_plan(single_partition_spark, 1, 0)
        != collect_plan(spark, 5, 1)
    )


def test_whole_documents_appear_as_often_as_sampled(spark):
    rows = [
        (doc_id, "w " * 10, "en", source)
        for doc_id, source in enumerate([*"aabcd", None])
    ]
    docs_df = with_conflicting_columns(make_corpus(spark, rows + rows[:1]))
    weights_df = table(
        spark,
        [("a", 4.0), ("b", 0.0), ("c", None), (None, 1.0), ("x", 9.0)],
        WEIGHT_SCHEMA,
    )
    mixed_df = select_mixed_documents(
        docs_df,
        plan_source_mix(document_sizes(docs_df), weights_df, 50, block_tokens=4),
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows(
        mixed_df.select("doc_id", "text", "lang", "source"), rows[:2] * 2 + rows[-1:]
    )


def test_empty_input_returns_empty_mix(spark):
    sizes_df = document_sizes(make_corpus(spark, []))
    mix = plan_source_mix(sizes_df, assign_cyclic_weights(sizes_df))
    assert (
        mix.documents.collect()
        == select_mixed_documents(make_corpus(spark, []), mix).collect()
        == []
    )


def test_report_meets_each_source_target(spark, sample_dir, sample_texts):
    sources_df = read_corpus_table(spark, sample_dir).select("doc_id", "source")
    rows = source_mix_usage(spark, sample_dir).join(sources_df, "doc_id").collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in sample_texts.items()
    }
    sampled_tokens = Counter()
    for row in rows:
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[r.source] - r.target) <= 0.5 and r.taken <= 3 * r.size
        for r in rows
    )
