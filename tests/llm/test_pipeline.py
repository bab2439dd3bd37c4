"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, cut_long_repeats, run
from rillwork.llm.staging import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, collect_tuples


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    passage = generate_prose("passage", 90)
    clean_rows = [
        (i, generate_prose(i, 200), "en", [None, "a", "b"][i % 3]) for i in range(90)
    ]
    overlapping_rows = [
        (i, generate_prose(i, 200) + sep + passage, "en", "a")
        for i, sep in enumerate(" \n", 90)
    ]
    duplicate_rows = [
        (100, clean_rows[0][1], "en", "b"),
        (101, clean_rows[1][1] + " Again.", "en", "b"),
    ]
    # The first text is deliberately corrupted.
    low_quality_rows = [
        (i, t, "en", "a")
        for i, t in enumerate([passage.replace(" ", "## "), *EDGE_CASE_TEXTS], 200)
    ]
    docs_df = make_corpus(
        spark, clean_rows + overlapping_rows + duplicate_rows + low_quality_rows
    )
    docs_df = with_conflicting_columns(
        docs_df.withColumn("n_chars", F.length("text").cast("long"))
    )

    stage_dfs = [docs_df]
    for _, stage in STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], "unused")))
    filtered_df, deduped_df, trimmed_df, mixed_df, encoded_df = stage_dfs[1:]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])

    columns = ["doc_id", "text", "lang", "source"]
    assert_rows(
        filtered_df.select(columns), clean_rows + overlapping_rows + duplicate_rows
    )
    assert_rows(deduped_df.select(columns), clean_rows + overlapping_rows)
    trimmed_rows = [
        (doc_id, text.removesuffix(passage), *rest)
        for doc_id, text, *rest in overlapping_rows
    ]
    assert_rows(trimmed_df.select(columns), clean_rows + trimmed_rows)
    assert trimmed_df.where("n_chars != length(text)").isEmpty()

    mixed_rows = collect_tuples(mixed_df.select(columns))
    word_counts = Counter()
    assert set(mixed_rows) <= set(clean_rows + trimmed_rows)
    for _, text, _, source in mixed_rows:
        word_counts[source] += len(split_words(text))
    for source, weight in ("a", 1), ("b", 2), (None, 3):
        assert abs(word_counts[source] - 92 * 200 * weight / 6) <= 100
    expected_tokens = sorted(
        (doc_id, library_ids(text)) for doc_id, text, _, _ in mixed_rows
    )
    assert (
        sorted(collect_tuples(encoded_df.select("doc_id", "token_ids")))
        == expected_tokens
    )


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    letters = " ".join(word[0] for word in split_words(generate_prose("letters", 51)))
    removed = [generate_prose("over", 51), letters]
    retained = generate_prose("just", 50)
    assert all(len(passage.encode()) < 390 for passage in [*removed, retained])
    removed.append(
        generate_prose("one long word", 100).replace(" ", "-").replace("\n", "-")
    )
    cases = [(passage, sep) for passage in [*removed, retained] for sep in " \n"]
    texts = [f"é{i}{sep}{passage}{sep}{i}é" for i, (passage, sep) in enumerate(cases)]
    expected = [
        (doc_id, text.replace(passage, "") if passage in removed else text)
        for doc_id, (text, (passage, _)) in enumerate(zip(texts, cases))
    ]
    trimmed_df = cut_long_repeats(spark, make_corpus(spark, texts), "unused")
    assert_rows(trimmed_df.select("doc_id", "text"), expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids"] and result_df.isEmpty()
    )
