"""Tests for substring deduplication, with and without a persistent index, against brute force."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from rillwork.llm.queries import long_repeat_removals
from rillwork.llm.suffix_dedup import remove_indexed_repeats, remove_repeats
from rillwork.llm.suffix_index import SuffixIndex
from rillwork.llm.suffixes import select_suffixes
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def brute_force_dedup_stats(texts, window):
    """Return the remaining bytes and the number of removed spans for each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[start : start + window])
        for t in texts
        for start in range(len(t) - window + 1)
    )
    results = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[hash(text[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((kept_bytes, len(re.findall(b"\1+", duplicate_mask))))
    return results


def count_duplicate_passage_bytes(texts, n_words):
    """Count the bytes in each text covered by word n-grams that occur more than once."""

    def iter_ngrams(text):
        matches = list(re.finditer(rb"[^ \t-\r]+", (text or "").encode()))
        words = tuple(match[0] for match in matches)
        for start, (first, last) in enumerate(zip(matches, matches[n_words - 1 :])):
            yield hash(words[start : start + n_words]), range(first.start(), last.end())

    counts = Counter(
        ngram_hash for text in texts for ngram_hash, _ in iter_ngrams(text)
    )
    return [
        len(
            {
                offset
                for ngram_hash, offsets in iter_ngrams(text)
                if counts[ngram_hash] > 1
                for offset in offsets
            }
        )
        for text in texts
    ]


def generate_overlapping_texts(window):
    """Generate texts by joining roughly window-sized substrings of a shared base text."""
    rng = random.Random(window)
    base_text = (
        "".join(rng.choices("abé\0", k=12 * window)) + "ab" * window + "c" * 2 * window
    )

    def sample_substring():
        start = rng.randrange(len(base_text))
        return base_text[start : start + rng.randint(window // 4, window * 5 // 4)]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 4)))
        for _ in range(120)
    ]


def assert_dedup_stats(deduped_df, texts, window):
    expected = [
        (doc_id, *result)
        for doc_id, result in enumerate(brute_force_dedup_stats(texts, window))
    ]
    assert_rows(
        deduped_df.selectExpr("doc_id", "kept_bytes", "size(removed)"), expected
    )


@pytest.mark.parametrize("window, batches", [(8, 1), (31, 2), (400, 3)])
def test_removes_exactly_the_bytes_in_duplicate_windows(spark, window, batches):
    texts = generate_overlapping_texts(window)
    assert_dedup_stats(
        remove_repeats(make_corpus(spark, texts), window, batches), texts, window
    )


def test_removes_duplicate_word_ngrams_and_byte_windows(spark):
    rng, window, n_words = random.Random(0), 60, 7
    base_words = generate_prose("stock", 900).split()

    def sample_phrase():
        start = rng.randrange(len(base_words))
        return rng.choice([" ", " ", "\n\t"]).join(
            base_words[start : start + rng.randint(3, 14)]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(sample_phrase() for _ in range(3)) for _ in range(60)),
    ]
    texts += [
        "a b c d e f g h",
        "x b c d e f g y",
        "k l m n o p q r",
        "k l m n o p q s",
    ]
    windows = []
    for i, text in enumerate((text or "").encode() for text in texts):
        words = list(re.finditer(rb"[^ \t-\r]+", text))
        spans = [
            (first.start(), last.end())
            for first, last in zip(words, words[n_words - 1 :])
        ]
        windows += [
            (tuple(text[start:end].split()), i, range(start, end))
            for start, end in spans
        ]
        starts = range(len(text) - window + 1)
        windows += [
            (text[offset : offset + window], i, range(offset, offset + window))
            for offset in starts
        ]
    counts = Counter(content for content, _, _ in windows)
    duplicate_positions = {
        (i, offset)
        for content, i, offsets in windows
        if counts[content] > 1
        for offset in offsets
    }
    expected_bytes = [
        bytes(
            byte
            for offset, byte in enumerate((text or "").encode())
            if (i, offset) not in duplicate_positions
        )
        for i, text in enumerate(texts)
    ]

    # IDs are null or shared by different texts, and some rows are exact duplicates.
    rows = [(i // 2 or None, i) for i in range(len(texts))]
    rows += rows[-4:]
    docs_df = with_conflicting_columns(
        make_corpus(spark, [(doc_id, texts[i]) for doc_id, i in rows])
    )
    deduped_df = remove_repeats(docs_df, window, batches=1, words=n_words)
    assert_rows(
        deduped_df.select("doc_id", "kept_bytes"),
        [(doc_id, expected_bytes[i]) for doc_id, i in rows],
    )


def test_index_persists_across_restarts_and_compacts_levels(
    spark, wary_spark, tmp_path
):
    texts = generate_overlapping_texts(48)
    index_dir = str(tmp_path / "an index's folder")
    level_history = []
    for start in 0, 40, 80, 40:
        index = SuffixIndex(spark, index_dir, window=48, buckets=3)
        index.add(make_corpus(spark, list(enumerate(texts))[start : start + 40]))
        level_history.append(index.level_sizes)
    assert level_history == [[1], [2], [2, 1], [4]]

    index = SuffixIndex(wary_spark, index_dir, window=48)
    assert_dedup_stats(
        remove_indexed_repeats(make_corpus(wary_spark, texts), index, max_contexts=5),
        texts,
        48,
    )
    with pytest.raises(ValueError):
        SuffixIndex(spark, index_dir, window=50)


def test_suffix_selection_is_sparse():
    text = generate_prose(0, 20_000).encode()
    assert len(select_suffixes(text, 400)) < len(text) / 100
    assert len(select_suffixes(b"a" * 100_000, 400)) == 1


def test_handles_edge_case_rows_and_window_length_boundary(spark):
    long_text = generate_prose(0, 60_000)
    shared = generate_prose(1, 200).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[1000:200_000],
        "z" * 400,
        "y" * 401,
        generate_prose(2, 200),
    ]
    texts += [f"{a}{shared[:400]}{b}{shared[500:899]}{a}" for a, b in ("é→", "©←")]
    rows = [*enumerate(texts[:-1]), (None, texts[-1]), (len(texts) - 3, texts[-3])]
    deduped_df = remove_repeats(
        with_conflicting_columns(make_corpus(spark, rows)), batches=1
    )
    expected_bytes = [remaining for remaining, _ in brute_force_dedup_stats(texts, 400)]
    expected = [
        (doc_id, kept_bytes)
        for (doc_id, _), kept_bytes in zip(rows, [*expected_bytes, expected_bytes[-3]])
    ]
    assert_rows(deduped_df.select("doc_id", "kept_bytes"), expected)
    assert set(CONFLICTING_COLUMNS) <= set(deduped_df.columns)
    edge_cases_df = deduped_df.where("doc_id IS NULL OR doc_id = 0").select("text")
    assert_rows(edge_cases_df, [(None,), (shared[500:899] + "©",)])


def test_empty_input_or_index_removes_nothing(spark, tmp_path):
    assert remove_repeats(make_corpus(spark, []), batches=2).collect() == []
    empty_index = SuffixIndex(spark, str(tmp_path))
    assert (
        remove_indexed_repeats(make_corpus(spark, ["a"]), empty_index).first().text
        == "a"
    )


def test_report_matches_brute_force(spark, sample_dir, sample_texts):
    stats = brute_force_dedup_stats(sample_texts.values(), 400)
    passage_byte_counts = count_duplicate_passage_bytes(sample_texts.values(), 51)
    sizes = {doc_id: len(text.encode()) for doc_id, text in sample_texts.items()}
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            n_spans,
            sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
        )
        for (doc_id, size), (kept_bytes, n_spans), n_passage_bytes in zip(
            sizes.items(), stats, passage_byte_counts
        )
    ]
    assert_rows(long_repeat_removals(spark, sample_dir), expected)


def test_report_counts_duplicate_passages_too_short_to_remove(spark, tmp_path):
    # Synthetic passages of 51 and 50 words, both well under 400 bytes.
    over_limit = " ".join(f"é{i}" for i in range(51))
    at_limit = " ".join(f"w{i}" for i in range(50))
    rewrapped = over_limit.replace(" ", "\r\n")
    cases = [
        (1, f"a {over_limit} b", len(over_limit.encode())),
        (None, f"c {rewrapped} d", len(rewrapped.encode())),
        (2, f"e {at_limit} f", 0),
        (3, f"g {at_limit} h", 0),
        (4, None, 0),
    ]
    cases += [cases[0], cases[2]]
    docs_df = make_corpus(spark, [(doc_id, text) for doc_id, text, _ in cases])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded_cases = [
        (doc_id, (text or "").encode(), n_bytes) for doc_id, text, n_bytes in cases
    ]
    expected = [
        (doc_id, len(text), 0, 0, sha256(text).hexdigest(), n_bytes)
        for doc_id, text, n_bytes in encoded_cases
    ]
    assert_rows(long_repeat_removals(spark, str(tmp_path)), expected)
