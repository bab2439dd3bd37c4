"""Tests for sentence span deduplication against a sequential reference implementation."""

import random

from rillwork.llm.queries import texts_without_repeated_sentences
from rillwork.llm.sentence_spans import remove_repeated_sentences
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_tuples


def deduplicate_spans_sequentially(documents):
    """Drop previously seen three-sentence spans from documents given as lists of sentences."""
    seen, results = set(), []
    for sentences in documents:
        duplicate_positions = set()
        for start in range(len(sentences) - 2):
            span = tuple(sentence.strip() for sentence in sentences[start : start + 3])
            if span in seen:
                duplicate_positions.update(range(start, start + 3))
            seen.add(span)
        results.append(
            "".join(s for i, s in enumerate(sentences) if i not in duplicate_positions)
        )
    return results


def test_span_deduplication_matches_sequential_reference(wary_spark):
    rng = random.Random(0)
    sentence_pool = ["So it goes. ", "So it goes.\n\n", "Why?! ", 'He said "né." ']
    sentence_pool += ["A title\n", "好。", "3.14 x.  "]
    documents = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(200)]
    docs_df = make_corpus(wary_spark, ["".join(sentences) for sentences in documents])
    deduped_df = remove_repeated_sentences(docs_df)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        enumerate(deduplicate_spans_sequentially(documents)),
    )


def test_removes_duplicate_passages_long_sentences_and_boilerplate(spark):
    passage = generate_prose("passage", 120) + "\n"
    sentence = "and so on " * 25 + "for ever.\n"
    base_texts = [
        generate_prose(seed, 80) + "\nThanks. Bye. See you.\n" for seed in range(3)
    ]
    texts = [
        base_texts[0] + passage + sentence,
        passage + base_texts[1],
        base_texts[2] + sentence,
    ]
    deduped_df = remove_repeated_sentences(make_corpus(spark, texts))
    without_boilerplate = [
        text.removesuffix("Thanks. Bye. See you.\n") for text in base_texts[1:]
    ]
    assert_rows(
        deduped_df.select("doc_id", "text"), enumerate([texts[0], *without_boilerplate])
    )


def test_report_removes_and_counts_shortest_spans(spark, tmp_path):
    texts = ["A. B. C.", "A. B. C.", "New. A. B. C. Other. A. B. C. End.", "A. B."]
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(
        texts_without_repeated_sentences(spark, str(tmp_path)),
        [
            (0, 0, 0, texts[0]),
            (1, 8, 1, ""),
            (2, 18, 2, "New. Other. End."),
            (3, 0, 0, texts[3]),
        ],
    )


def test_handles_edge_case_rows(spark):
    text = generate_prose(0, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text),
        (50, text),
        (51, text),
        (None, text),
    ]
    deduped_df = remove_repeated_sentences(
        with_conflicting_columns(make_corpus(spark, rows))
    )
    assert_rows(deduped_df.select("doc_id", "text"), [*rows[:-2], (51, ""), (None, "")])
    assert set(CONFLICTING_COLUMNS) <= set(deduped_df.columns)
    assert_rows(deduped_df.select("cut", "document").distinct(), [("extra", "extra")])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(make_corpus(spark, [])).collect() == []


def test_report_empties_only_later_duplicates(spark, sample_dir, sample_texts):
    rows = sorted(collect_tuples(texts_without_repeated_sentences(spark, sample_dir)))
    seen = set()
    assert [row[0] for row in rows] == sorted(sample_texts)
    for doc_id, n_removed, _, text in rows:
        original = sample_texts[doc_id]
        assert len(text.encode()) + n_removed == len(original.encode())
        assert not text.strip() or original not in seen or len(original) < 200
        seen.add(original)
    assert sum(n_removed == 0 for _, n_removed, _, _ in rows) > 0.7 * len(rows)
