"""Counter keys and other record-level transformations for user actions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillwork.functions.expressions import quoted
from rillwork.functions.text import composite_key
from rillwork.functions.times import DAY, HOUR, period_start
from rillwork.operators.counters import Counter
from rillwork.operators.transforms import map_records
from rillwork.plans.scratch import create_scratch_folder
from rillwork.sources.tables import Source, open_table, read_table, table_path

KEY_FIELDS = "userid,ip,action_name"
ALLOWED_FIELDS = ("userid", "ip", "phone", "action_name")
ARRIVAL_ORDER = ("received_at", "action_id")

# Counter for the output of `to_keyed_actions`.
KEY_COUNTER = Counter(["counter_key"], *ARRIVAL_ORDER)

# HyperLogLog (HLL) sketches with 2^15 registers have a standard error of about 0.6%.
SKETCH_BITS = 15
SUMMARY_SCHEMA = "hour_start timestamp, deliveries bigint, key_sketch binary"

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_ADDRESS = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"


def to_keyed_actions(actions: DataFrame, fields: str = KEY_FIELDS) -> DataFrame:
    """Select the arrival-order columns and a `counter_key` built from `fields`."""
    counter_key = composite_key(fields, ALLOWED_FIELDS).alias("counter_key")
    return actions.select(*ARRIVAL_ORDER, counter_key)


def profile_keys(
    spark: SparkSession, source: Source, fields: str = KEY_FIELDS
) -> DataFrame:
    """Profile each counter key: MD5 digest, event counts and number of colliding value tuples."""
    key_cols = [name for name in ALLOWED_FIELDS if name in fields.split(",")]
    actions = (
        open_table(spark, source, "user_actions")
        .select("action_id", *key_cols)
        .distinct()
    )
    value_counts = actions.groupBy(*key_cols).agg(F.count("*").alias("events"))
    has_null_field = (
        " OR ".join(f"{quoted(name)} IS NULL" for name in key_cols) or "false"
    )
    stats = value_counts.groupBy(
        composite_key(fields, key_cols).alias("counter_key")
    ).agg(
        F.sum("events").alias("events"),
        F.sum(F.expr(f"if({has_null_field}, events, 0)")).alias("incomplete_events"),
        F.count("*").alias("field_sets"),
    )
    return stats.select(
        "counter_key", F.md5("counter_key").alias("digest"), *stats.columns[1:]
    )


def summarize_active_keys(
    spark: SparkSession, source: Source, output: str, fields: str = KEY_FIELDS
) -> None:
    """Append one mergeable HLL sketch of the counter keys per UTC hour to a summary table."""
    actions = to_keyed_actions(open_table(spark, source, "user_actions"), fields)
    hourly_sketches = actions.groupBy(
        period_start("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("counter_key", SKETCH_BITS).alias("key_sketch"),
    )
    hourly_sketches.write.parquet(output, mode="append")


def estimate_active_keys(spark: SparkSession, summaries: str) -> DataFrame:
    """Estimate distinct counter keys per hour and per day using only the summary table."""
    hourly_sketches = spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)
    day_start = period_start("hour_start", DAY)
    grains = F.create_map(F.lit("hour"), "hour_start", F.lit("day"), day_start)
    periods = hourly_sketches.select(
        "*", F.explode(grains).alias("grain", "period_start")
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("deliveries").alias("deliveries"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("active_keys"),
    )


def mask_text(text: Column, visible: int = 4) -> Column:
    """Replace all but the last `visible` characters with asterisks."""
    return F.concat(
        F.repeat(F.lit("*"), F.length(text) - visible), F.right(text, F.lit(visible))
    )


def action_composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the (user, IP, action name) counter keys, including null fields and collisions."""
    return profile_keys(spark, table_path(data_dir, "user_actions"))


def approx_active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of active counter keys per hour and per day."""
    summary_path = f"{create_scratch_folder(spark, 'active-keys')}/summaries"
    summarize_active_keys(spark, table_path(data_dir, "user_actions"), summary_path)
    return estimate_active_keys(spark, summary_path)


def action_custom_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actions from IPv4 addresses, keyed by /24 network, with phone numbers masked."""
    masked_actions = map_records(
        read_table(spark, data_dir, "user_actions"),
        predicate=F.col("ip").rlike(IPV4_ADDRESS),
        key={"network": F.substring_index("ip", ".", 3)},
        mapper={"masked_phone": mask_text(F.col("phone"))},
    )
    return masked_actions.select("action_id", "network", "masked_phone").distinct()
