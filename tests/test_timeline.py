"""Tests that ordered scans and joins match naive results and spread hot keys across tasks."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rillwork.plans.files import OwnedFolder, SharedPath
from rillwork.plans.joins import anti_join, lookup_join
from rillwork.plans.scratch import create_scratch_folder, scratch_scope, shared_folder
from rillwork.plans.slicing import SLICE
from rillwork.plans.timeline import Timeline
from rillwork.session import using_settings
from rillwork.sources.bounded import from_records
from tests.awkward_tables import with_duplicates
from tests.support import assert_rows, at, collect_tuples


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("session", ["spark", "wary_spark"])
def test_chained_scans_match_python_reference(request, session, keys):
    rng = random.Random(2)
    records = [
        (
            rng.choice(["hot"] * 5 + [None] * 3 + list("abc")),
            at(rng.randrange(9) / 10**6),
            i,
            value,
        )
        for i, value in enumerate(rng.choices([None] * 60 + list(range(-9, 9)), k=600))
    ]
    schema = "key string, time timestamp, id int, value int"
    df = from_records(
        request.getfixturevalue(session), with_duplicates(rng, records), schema
    )
    timeline = Timeline.of(df, keys, ["time", "id"]).running_sum(total="value", n="1")
    timeline = (
        timeline.max_before(high="value")
        .preceding(last="value")
        .following(next="value")
    )

    expected = []
    for record in records:
        group = sorted((r[1:] for r in records if not keys or r[0] == record[0]))
        index = group.index(record[1:])
        preceding = [value for *_, value in group[:index] if value is not None]
        following = [value for *_, value in group[index + 1 :] if value is not None]
        window_values = (
            max(preceding, default=None),
            (preceding or [None])[-1],
            (following or [None])[0],
        )
        expected.append(
            (*record, sum(preceding) + (record[3] or 0), index + 1, *window_values)
        )
    assert_rows(timeline.rows, expected)


def test_scans_handle_group_larger_than_window_buffer(spark):
    df = spark.range(10_000).selectExpr(
        "id < 0 AS key", "id", "if(id IN (10, 9000), id, NULL) AS x"
    )
    timeline = Timeline.of(df, ["key"], ["id"]).preceding(last="x").following(next="x")
    expected = [
        (None, 10, 10),
        (None, 9000, 1),
        (10, 9000, 8989),
        (10, None, 1),
        (9000, None, 999),
    ]
    assert_rows(timeline.rows.groupBy("last", "next").count(), expected)


def test_hot_key_is_split_evenly_with_identical_timestamps(wary_spark):
    df = wary_spark.range(60_000).selectExpr(
        "if(id < 20000, -1, id div 7) AS key", "0 AS time", "id"
    )
    timeline = Timeline.of(df, ["key"], ["time", "id"])
    [max_slice_size] = (
        timeline.deliveries.groupBy("key", SLICE).count().agg(F.max("count")).first()
    )
    assert len(timeline.hot_ranges) == 1
    assert max_slice_size < 60_000 / 25


def test_heavily_duplicated_rows_are_deduplicated_before_sort(wary_spark):
    df = wary_spark.range(9000).selectExpr("1 AS key", "greatest(id, 3000) AS id")
    assert Timeline.of(df, ["key"], ["id"]).deliveries.count() == 6000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(wary_spark, how):
    skewed_df = wary_spark.range(6000).selectExpr(
        "nullif(greatest(id div 20, 150), 160) AS key", "id"
    )
    lookup_df = wary_spark.range(400).selectExpr("id div 2 AS key", "id AS found")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(wary_spark, settings):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert_rows(joined_df, collect_tuples(skewed_df.join(lookup_df, "key", how)))
        key_partitions = collect_tuples(joined_df.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 150}) > 4


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same key types"):
        lookup_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_anti_join_of_small_batch_avoids_shuffling_large_table(spark, capsys):
    batch_df = from_records(spark, [-1, 7, None], "id long")
    unmatched_df = anti_join(batch_df, spark.range(3_000_000), ["id"])
    unmatched_df.explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
    assert_rows(unmatched_df, [(-1,), (None,)])


def test_scratch_folders_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_dir = SharedPath(spark, create_scratch_folder(spark, "outer"))
    with scratch_scope():
        inner_dir = SharedPath(spark, create_scratch_folder(spark, "inner"))
        assert inner_dir.exists() and str(inner_dir).startswith(shared_folder(spark))
    assert outer_dir.exists() and not inner_dir.exists()


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder.create(SharedPath(spark, str(tmp_path)))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
