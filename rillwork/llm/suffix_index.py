"""An incremental, LSM-style index of sparse suffix arrays for a corpus ingested in batches.

Each batch gets a suffix array, which is merge-joined against the existing levels. Levels with the
same batch count are then compacted, following the logarithmic method (Bentley and Saxe, 1980).
After n batches there are at most log2(n) + 1 levels, and each suffix has been rewritten at most
log2(n) times.

Each level is a bucketed table sorted by the suffixes' leading bytes and then by stem hash, so scans
and merges need no shuffle. A level stores one suffix per stem, so even very common passages cause
no bucket skew. The other occurrences are written to a match log.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.llm.blocks import to_byte_strings, map_blocks
from rillwork.llm.corpus import DOCUMENT_KEY_TYPE, document_key, repartition_small_input
from rillwork.llm.staging import shuffle_join, skew_join_settings, stored
from rillwork.llm.suffixes import HEAD_BYTES, SUFFIX_FIELDS, select_suffixes
from rillwork.plans.files import OwnedFolder, SharedPath
from rillwork.plans.scratch import scratch_scope
from rillwork.session import int_setting, using_settings

STEM_KEYS = ["head", "stem"]

# Encodes texts into the byte representation used for indexing and matching.
TextEncoder = Callable[[pa.Array], pa.Array]

_SUFFIX_SCHEMA = f"{SUFFIX_FIELDS}, document {DOCUMENT_KEY_TYPE}"
_LOCATION_COLUMNS = ["context", "start", "end", "length", "lead", "document"]
_SORTED_BUCKET_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SuffixIndex:
    """A single-writer suffix index on shared storage that later sessions can reopen and extend.

    `window` is the minimum duplicate length in bytes. `buckets` defaults to the number of shuffle
    partitions and should be sized for the final corpus. Neither can change after the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: int = 400,
        buckets: int | None = None,
    ):
        if window < HEAD_BYTES:
            raise ValueError(f"a repeat must have at least {HEAD_BYTES} bytes")
        self._spark = spark
        self._folder = SharedPath(spark, folder)
        self._made: dict[str, OwnedFolder] = {}
        if latest_manifest := self._folder.last_child("manifest-*"):
            self._manifest = json.loads((self._folder / latest_manifest).read_text())
        else:
            buckets = buckets or int_setting(spark, "spark.sql.shuffle.partitions", 200)
            self._manifest = {
                "window": window,
                "buckets": buckets,
                "levels": [],
                "matches": [],
            }
        if self.window != window:
            raise ValueError(
                f"the index in {folder} is for repeats of {self.window} bytes"
            )

    @property
    def window(self) -> int:
        """Return the minimum duplicate length in bytes."""
        return self._manifest["window"]

    @property
    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [size for size, _ in self._manifest["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents atomically. Re-adding a batch does not change the results."""
        with scratch_scope():
            self.add_suffixes(stored(select_document_suffixes(docs, self.window)))

    def add_suffixes(self, suffixes: DataFrame) -> None:
        """Index a batch of suffixes from `select_document_suffixes`."""
        levels = list(self._manifest["levels"])
        spark = self._spark
        with scratch_scope(), skew_join_settings(spark), using_settings(
            spark, _SORTED_BUCKET_SETTINGS
        ):
            is_periodic = F.col("end") - F.col("start") > F.col("length")
            level_name = self._write_level(suffixes.withColumn("repeats", is_periodic))
            stem_matches = stored(self.merge_scan(level_name))
            batch_matches = shuffle_join(
                suffixes, stem_matches.select(*STEM_KEYS).distinct(), STEM_KEYS
            )
            log_name = self._new_folder("matches")
            stem_matches.unionByName(batch_matches).write.parquet(self._path(log_name))

            size, levels_to_merge = 1, [level_name]
            while levels and levels[-1][0] == size:
                levels_to_merge.append(levels.pop()[1])
                size *= 2
            if size > 1:
                level_name = self._write_level(
                    reduce(DataFrame.union, map(self._read_level, levels_to_merge))
                )

        self._commit(
            levels=[*levels, (size, level_name)],
            matches=[*self._manifest["matches"], log_name],
        )
        for name in levels_to_merge:
            if name != level_name and name in self._made:
                self._made.pop(name).remove()

    def merge_scan(self, level_name: str) -> DataFrame:
        """Return a suffix for each stem repeated within a new level or shared with an older one."""
        new_level = self._read_level(level_name)
        older_levels = (
            self._read_level(name).hint("merge") for _, name in self._manifest["levels"]
        )
        level_matches = (
            level.join(new_level.select(*STEM_KEYS), STEM_KEYS, "semi")
            for level in older_levels
        )
        return reduce(DataFrame.union, level_matches, new_level.where("repeats")).drop(
            "repeats"
        )

    def matches(self) -> DataFrame:
        """Return every suffix whose stem occurs more than once. May contain duplicate rows."""
        log_paths = [self._path(name) for name in self._manifest["matches"]]
        return self._spark.read.schema(_SUFFIX_SCHEMA).parquet(*log_paths)

    def _write_level(self, suffixes: DataFrame) -> str:
        buckets = self._manifest["buckets"]
        name = self._new_folder("level")
        is_repeated = (F.count("*") > 1) | F.bool_or("repeats")
        first_location = F.min(F.struct(*_LOCATION_COLUMNS))
        with using_settings(
            self._spark, {"spark.sql.shuffle.partitions": str(buckets)}
        ):
            stems = suffixes.groupBy(*STEM_KEYS).agg(
                first_location.alias("first"), is_repeated.alias("repeats")
            )
            level = stems.select(*STEM_KEYS, "first.*", "repeats").repartition(
                buckets, *STEM_KEYS
            )
            writer = level.write.bucketBy(buckets, *STEM_KEYS).sortBy(*STEM_KEYS)
            with self._table_name() as table:
                writer.saveAsTable(table, format="parquet", path=self._path(name))
        return name

    def _read_level(self, name: str) -> DataFrame:
        location = self._path(name).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SUFFIX_SCHEMA}, repeats boolean) USING parquet"
                " CLUSTERED BY (head, stem) SORTED BY (head, stem)"
                f" INTO {self._manifest['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary name for an external table and drop the table on exit.

        A table is needed because Spark only reads bucketing metadata from its catalog.
        """
        name = f"rillwork_suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _new_folder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made[name] = OwnedFolder.create(self._folder / name)
        return name

    def _path(self, name: str) -> str:
        return (self._folder / name / "rows").qualified()

    def _commit(self, **changes) -> None:
        manifest = self._manifest | changes
        temp_path = self._folder / f"_manifest-{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(manifest))
        temp_path.rename_to(self._folder / f"manifest-{len(manifest['matches']):08d}")
        self._manifest = manifest


def select_document_suffixes(
    docs: DataFrame, window: int, encoder: TextEncoder | None = None
) -> DataFrame:
    """Return the suffixes that start at the minimizers of the documents' windows."""

    def select_block_suffixes(keys: pa.Array, texts: pa.Array) -> list:
        encoded_texts = encoder(texts) if encoder else texts
        suffixes_by_doc = [
            select_suffixes(text, window) for text in to_byte_strings(encoded_texts)
        ]
        doc_indices = np.repeat(
            np.arange(len(suffixes_by_doc)),
            [len(suffixes) for suffixes in suffixes_by_doc],
        )
        return [*np.concatenate(suffixes_by_doc).T, keys.take(doc_indices)]

    keyed_docs = repartition_small_input(
        docs.select(document_key().alias("document"), "text")
    )
    return map_blocks(keyed_docs, select_block_suffixes, _SUFFIX_SCHEMA)
