"""Streaming sources: files, Kafka topics and sockets."""

from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rillwork.session import int_setting
from rillwork.sources.tables import SCHEMAS, Source

# Maximum input per micro-batch. Any remaining backlog is deferred to later micro-batches.
BATCH_BYTES_SETTING = "spark.rillwork.stream.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 64 * 2**20
DEFAULT_BATCH_MESSAGES_PER_CORE = 1_000_000


def open_stream(
    spark: SparkSession, source: Source, name: str, in_any_order: bool = False
) -> DataFrame:
    """Stream a folder of Parquet files using the declared schema of the table `name`.

    To publish several files atomically, producers rename a completed subfolder into the folder.
    Micro-batch size is limited only if the job accepts out-of-order rows (`in_any_order`).
    """
    if isinstance(source, DataFrame):
        return source
    reader = _rate_limited_reader(spark) if in_any_order else spark.readStream
    return reader.schema(SCHEMAS[name]).parquet(source, recursiveFileLookup=True)


def open_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Stream a folder of UTF-8 text files, or `socket://host:port`, into a `line_text` column.

    Files are split on line feeds only. The socket source cannot replay data after a failure,
    so use it only for testing.
    """
    if isinstance(source, DataFrame):
        return source
    url = urlsplit(source)
    if url.scheme == "socket":
        lines_df = spark.readStream.load(
            format="socket", host=url.hostname, port=url.port
        )
    else:
        lines_df = _rate_limited_reader(spark).text(
            source, lineSep="\n", recursiveFileLookup=True
        )
    return lines_df.toDF("line_text")


def open_topic(
    spark: SparkSession, source: Source, in_any_order: bool = False
) -> DataFrame:
    """Follow `kafka://servers/topic?option=value`, or a folder of stored messages."""
    if isinstance(source, str) and urlsplit(source).scheme == "kafka":
        reader = _rate_limited_reader(spark) if in_any_order else spark.readStream
        return from_kafka_records(reader.load(format="kafka", **kafka_options(source)))
    return open_stream(spark, source, "topic_messages", in_any_order)


def kafka_options(url: str) -> Mapping[str, str]:
    """Parse a Kafka topic URL into reader options. Defaults to the earliest offset."""
    parts = urlsplit(url)
    topic = parts.path.strip("/")
    if not (parts.netloc and topic):
        raise ValueError("a topic address has the form kafka://servers/topic")
    return {
        "kafka.bootstrap.servers": parts.netloc,
        "subscribe": topic,
        "startingOffsets": "earliest",
        **dict(parse_qsl(parts.query)),
    }


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka connector to the `topic_messages` schema."""
    return kafka_df.selectExpr(
        "`offset` AS msg_offset",
        "bigint(`partition`) AS partition_no",
        "`timestamp` AS sent_at",
        "`key` AS msg_key",
        "`value` AS payload",
    )


def _rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    cores = spark.sparkContext.defaultParallelism
    batch_bytes = int_setting(
        spark, BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES_PER_CORE * cores
    )
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes,
        maxOffsetsPerTrigger=DEFAULT_BATCH_MESSAGES_PER_CORE * cores,
    )
