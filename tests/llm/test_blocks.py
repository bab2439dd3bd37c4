"""Tests that Python workers receive texts in size-limited batches."""

import pyarrow as pa

from rillwork.llm.blocks import (
    ARROW_BATCH_SETTING,
    BLOCK_BYTES,
    limit_arrow_batches,
    map_blocks,
)
from tests.support import collect_tuples


def make_long_texts(spark):
    return spark.range(0, 300, 1, 1).selectExpr("rpad(string(id), 100000, 'x') AS text")


def test_arrow_batches_are_limited_to_about_one_block(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    limit_arrow_batches(session)
    sizes = [
        size
        for [size] in collect_tuples(
            make_long_texts(session).mapInArrow(get_batch_sizes, "size bigint")
        )
    ]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 1.1 * BLOCK_BYTES


def test_blocks_stay_bounded_with_custom_session_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "64m")
    blocks_df = map_blocks(
        make_long_texts(session), lambda texts: [[len(texts)]], "n_rows bigint"
    )
    row_counts = [count for [count] in collect_tuples(blocks_df)]
    assert session.conf.get(ARROW_BATCH_SETTING) == "64m"
    assert sum(row_counts) == 300 and 100_000 * max(row_counts) <= BLOCK_BYTES
