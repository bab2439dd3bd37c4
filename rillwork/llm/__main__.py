"""Command-line entry point for the corpus reports."""

from rillwork.cli import main
from rillwork.llm import queries

REPORTS = [
    queries.quality_verdicts,
    queries.learned_quality_scores,
    queries.near_duplicate_components,
    queries.texts_without_repeated_sentences,
    queries.long_repeat_removals,
    queries.source_mix_usage,
    queries.token_round_trips,
    queries.document_shards,
    queries.embedding_neighbours,
]

if __name__ == "__main__":
    main(functions=REPORTS)
