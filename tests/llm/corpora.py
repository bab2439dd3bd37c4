"""Small synthetic corpora and DataFrame helpers shared by the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Texts that tend to break tokenizers and splitters. The garbled ones are deliberate.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "it's  he'll 'S\n\n\nwe've 'd '",
    "a b  c  d 　\u0085e \x1c\x1f f",
    "Ünï çödé 漢字。句子！ 🙂🙂 é ١٢٣ Ⅷ",
    "\0 nul\0\0 ",
    "a" * 3001,
    " " * 700 + "x" + "\n" * 500,
    "ab " * 900,
    "<|endoftext|> ### $$$ a|b",
]

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "document cut removed kept_bytes position target turn rejected own x size kept Shard slot"
    " _salt count start end bucket features population origin a.b"
).split()


def generate_prose(seed, n_words):
    """Generate random sentences and lines. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdlué", k=rng.randint(2, 8)))
        + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        for _ in range(n_words)
    ]
    return "".join(words).rstrip(" ,.\n") + "."


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def make_corpus(spark, texts, partitions=3):
    """Build a corpus DataFrame from texts (auto-numbered) or (id, text[, lang, source]) rows."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    rows = [row if len(row) == 4 else (*row, "en", "web") for row in rows]
    return table(spark, rows, DOCUMENT_SCHEMA).coalesce(partitions)


def table(spark, rows, schema):
    """Create a DataFrame via Arrow so that reading it does not need a Python worker."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, row_type)))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
