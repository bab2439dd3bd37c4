"""Incrementally updated token counts match those from re-encoding the edited text."""

import random

from rillwork.llm.staging import stored
from rillwork.llm.token_counts import LEAF_CHARS, apply_edits, build_token_trees
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

EDIT_SCHEMA = "doc_id bigint, start int, end int, replacement string"


def generate_random_edits(rng, row):
    """Generate edits at and near leaf boundaries, where context matters, and at random offsets."""
    leaf_sizes = row.char_sums[len(row.char_sums) // 2 :]
    boundaries = [0]
    for size in leaf_sizes:
        boundaries.append(boundaries[-1] + size)
    boundary_offsets = [rng.choice(boundaries) + rng.randint(-2, 2) for _ in range(6)]
    random_offsets = [rng.randint(0, len(row.text)) for _ in range(2)]
    starts = sorted(
        {
            min(max(offset, 0), len(row.text))
            for offset in boundary_offsets + random_offsets
        }
    )
    replacements = [
        "",
        "",
        " ",
        "\n ",
        "  x",
        "'s",
        "s",
        "7",
        "é ",
        " ",
        generate_prose(rng.random(), 300),
    ]
    return [
        (
            start,
            min(start + rng.choice([0, 0, 1, 2, 700]), limit),
            rng.choice(replacements),
        )
        for start, limit in zip(starts, [*starts[1:], len(row.text)])
    ]


def test_counts_stay_exact_over_repeated_edits(spark, vocabulary, library_ids):
    rng = random.Random(5)
    whitespace_texts = ["".join(rng.choices("  \n\ta's1.", k=2000)) for _ in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *whitespace_texts,
        *(generate_prose(n, 400) for n in range(40)),
    ]
    trees = stored(
        build_token_trees(
            with_conflicting_columns(make_corpus(spark, texts)), vocabulary
        )
    )
    expected = dict(enumerate(text or "" for text in texts))
    for _ in range(5):
        rows, edits = trees.collect(), []
        assert {row.doc_id: row.text for row in rows} == expected
        for row in rows:
            assert row.n_tokens == row.token_sums[1] == len(library_ids(row.text))
            for sums in row.char_sums, row.token_sums:
                assert sums[1 : len(sums) // 2] == [
                    a + b for a, b in zip(sums[2::2], sums[3::2])
                ]
            for start, end, replacement in reversed(generate_random_edits(rng, row)):
                text = expected[row.doc_id]
                expected[row.doc_id] = text[:start] + replacement + text[end:]
                edits.append((row.doc_id, start, end, replacement))
        trees = stored(apply_edits(trees, table(spark, edits, EDIT_SCHEMA), vocabulary))


def test_small_edit_to_long_text_reencodes_few_characters(
    spark, vocabulary, library_ids
):
    text = generate_prose(0, 100_000)
    trees = build_token_trees(make_corpus(spark, [text]), vocabulary)
    row = apply_edits(
        trees, table(spark, [(0, 300_000, 300_005, "zq")], EDIT_SCHEMA), vocabulary
    ).first()
    assert row.n_tokens == len(library_ids(text[:300_000] + "zq" + text[300_005:]))
    assert row.n_tokens - row.token_change == len(library_ids(text))
    assert row.n_encoded_chars < 3 * LEAF_CHARS


def test_rejects_invalid_edits_and_applies_duplicates_once(spark, vocabulary):
    docs = make_corpus(spark, [(1, "abcdef"), (1, "abcdef"), (None, "abc"), (2, None)])
    valid = [
        (1, 0, 2, "X"),
        (1, 0, 2, "X"),
        (1, 4, 5, None),
        (1, 6, 6, "b"),
        (1, 6, 6, "a"),
    ]
    invalid = [
        (1, 1, 3, "Y"),
        (1, None, 3, "Y"),
        (1, 3, 2, "Y"),
        (1, -1, 0, "Y"),
        (1, 5, 7, "Y"),
    ]
    edits = table(
        spark,
        [*valid, *invalid, (None, 0, 1, ""), (9, 0, 0, "Z"), (2, 0, 0, "new")],
        EDIT_SCHEMA,
    )
    trees = with_conflicting_columns(build_token_trees(docs, vocabulary))
    assert_rows(
        apply_edits(trees, edits, vocabulary).select(
            "doc_id", "text", "n_applied", "n_refused"
        ),
        [
            (1, "Xcdfab", 4, 5),
            (1, "Xcdfab", 4, 5),
            (None, "abc", 0, 0),
            (2, "new", 1, 0),
        ],
    )


def test_empty_tables(spark, vocabulary):
    trees = build_token_trees(make_corpus(spark, []), vocabulary)
    assert apply_edits(trees, table(spark, [], EDIT_SCHEMA), vocabulary).collect() == []
