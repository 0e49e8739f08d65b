"""Log quality reports: malformed lines, schema drift, late events, outages and type mismatches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    CART,
    IMPRESSION,
    ORDER,
    VIEW,
    event_kind,
    is_kind,
)
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    parse_instant,
    period_number,
    utc_day,
)
from shoptrail.operators.decode import (
    is_array,
    is_blank,
    parse_lines,
    raw_field,
    parse_variant_object,
)
from shoptrail.operators.enrich import with_catalog_types
from shoptrail.operators.filters import filter_nonempty_ids, filter_timestamped
from shoptrail.operators.measures import max_before
from shoptrail.operators.paths import VISITOR_KEY
from shoptrail.operators.timeline import Timeline
from shoptrail.session import settings
from shoptrail.sources.scratch import materialize

# Faults that make a line unusable for path analysis. Other faults fall back to default values.
QUARANTINED_FAULTS = ("not_object", "missing_time", "bad_time")
FAULTS = (*QUARANTINED_FAULTS, "missing_visitor", "wrong_shape", "missing_product")

# Scales a median absolute deviation to the standard deviation of normally distributed data.
_MAD_TO_STDDEV = 1.4826

# Maps Spark type name prefixes to JSON types. Any other type is a number.
_JSON_TYPES = {
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
    "BOO": "boolean",
    "VOI": "null",
}


def diagnose_lines(lines: DataFrame) -> DataFrame:
    """Label each line with its first ``fault`` (null if none) and a ``quarantined`` flag.

    Check order: ``not_object``, ``missing_time``, ``bad_time``, ``missing_visitor``,
    ``wrong_shape`` (an array where a single product id is expected, or vice versa) and
    ``missing_product`` (a view or cart add without id or type). Blank lines have no fault, and an
    empty string does not count as missing.
    """
    kind = event_kind(raw_field("event"))
    product_id = raw_field("properties.product_id")
    is_list = is_array("properties.product_id")
    is_missing_product = (
        product_id.isNull() | raw_field("properties.product_type").isNull()
    )
    fault = (
        F.when(is_blank(), None)
        .when(F.isnull("record"), "not_object")
        .when(raw_field("receivedAt").isNull(), "missing_time")
        .when(parse_instant(raw_field("receivedAt")).isNull(), "bad_time")
        .when(raw_field("anonymousId").isNull(), "missing_visitor")
        .when(kind.isin(VIEW, CART, ORDER) & is_list, "wrong_shape")
        .when((kind == IMPRESSION) & product_id.isNotNull() & ~is_list, "wrong_shape")
        .when(kind.isin(VIEW, CART) & is_missing_product, "missing_product")
    )
    quarantined = F.col("fault").isin(*QUARANTINED_FAULTS).eqNullSafe(True)
    return (
        parse_lines(lines)
        .withColumn("fault", fault)
        .select(
            "line_id", "file_name", "fault", quarantined.alias("quarantined"), "line"
        )
    )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Return the line count and the first and last file per event name, field and JSON type.

    Fields are the top-level keys and those directly inside ``properties``. Lines that are not
    exactly one JSON object are ignored.
    """
    # Keep the last value of a duplicate key, consistent with event decoding.
    with settings(lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return materialize(_count_fields(lines))


def _count_fields(lines: DataFrame) -> DataFrame:
    def extract_field_types(variant_map: Column, prefix: str) -> Column:
        field_types = F.transform(
            F.map_entries(variant_map),
            lambda entry: F.struct(
                F.concat(F.lit(prefix), entry.key).alias("field"),
                _json_type(entry.value).alias("json_type"),
            ),
        )
        return F.coalesce(field_types, F.array())

    root = F.col("top")
    event_name = root["event"]
    properties = F.try_variant_get(root["properties"], "$", "map<string, variant>")
    objects = lines.select("file_name", parse_variant_object().alias("top"))
    # There are few distinct schemas, so aggregate by schema before exploding the fields.
    schema_counts = objects.groupBy(
        "file_name",
        F.when(_json_type(event_name) == "string", event_name.cast("string")).alias(
            "event"
        ),
        F.concat(
            extract_field_types(root, ""),
            extract_field_types(properties, "properties."),
        ).alias("fields"),
    ).count()
    return (
        schema_counts.select(
            "file_name", "event", "count", F.inline(F.array_distinct("fields"))
        )
        .groupBy("event", "field", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def measure_lateness(events: DataFrame) -> DataFrame:
    """Count out-of-order events and measure their lateness, per UTC day.

    Lateness is how far an event's timestamp lags the maximum timestamp of all earlier arrivals.
    ``behind_visitor`` counts the events that are late within their own visitor's arrivals, which
    are the ones that can change a path.
    """
    timestamped = filter_timestamped(events)
    overall = Timeline(timestamped, [], ["seq"]).scan(
        timestamped, latest=max_before("received_at")
    )
    per_visitor = Timeline(timestamped, VISITOR_KEY, ["seq"]).scan(
        timestamped, latest=max_before("received_at")
    )

    day = utc_day("received_at").alias("event_day")
    lateness = F.greatest(micros_between("received_at", "latest"), F.lit(0))
    overall_stats = overall.groupBy(day).agg(
        F.count("*").alias("events"),
        F.count_if(lateness > to_micros(MINUTE)).alias("over_minute"),
        F.count_if(lateness > to_micros(HOUR)).alias("over_hour"),
        F.count_if(lateness > to_micros(DAY)).alias("over_day"),
        F.max(lateness).alias("max_late_micros"),
    )
    visitor_stats = per_visitor.groupBy(day).agg(
        F.count_if(lateness > 0).alias("behind_visitor")
    )
    return overall_stats.join(visitor_stats, "event_day")


def detect_hourly_anomalies(
    events: DataFrame,
    min_score: float = 4.0,
    first_hour: datetime | None = None,
    last_hour: datetime | None = None,
) -> DataFrame:
    """Find the hours where an event kind's volume is far from its baseline for that hour of day.

    These indicate tracker outages, or traffic spikes that will distort the counts. The baseline,
    ``usual``, is the median over all days in the log, with empty hours counted as 0. ``score`` is a
    robust z-score. Its standard deviation is estimated from the median absolute deviation, so that
    outliers do not mask each other, and is floored at the expected Poisson noise.

    Every hour from ``first_hour`` to ``last_hour`` is scored; they default to the hours of the first
    and last events. Pass the current hour as ``last_hour`` to detect an ongoing outage.
    """
    hourly_counts = materialize(
        filter_timestamped(events)
        .groupBy("kind", period_number("received_at", HOUR).alias("hour"))
        .count()
    )
    kinds = hourly_counts.select(F.collect_set("kind")).scalar()
    hour_of_day = F.pmod("hour", F.lit(24))

    def resolve_bound(override: datetime | None, default: Column) -> Column:
        return F.coalesce(
            period_number(F.lit(override).cast("timestamp"), HOUR), default
        )

    hour_spine = (
        hourly_counts.select(
            resolve_bound(first_hour, F.min("hour")),
            resolve_bound(last_hour, F.max("hour")),
        )
        .toDF("first", "last")
        .filter("first <= last")
        .selectExpr("last", "explode(sequence(first, last, 24L)) AS start")
        .repartition("start")
        .selectExpr("explode(sequence(start, least(start + 23, last))) AS hour")
        .withColumn("kinds", kinds)
        .select("hour", F.explode("kinds").alias("kind"))
    )
    # One row per day in each partition.
    baseline_window = Window.partitionBy("kind", hour_of_day)
    residual = F.col("events") - F.col("usual")
    robust_stddev = F.greatest(
        F.median(F.abs(residual)).over(baseline_window) * _MAD_TO_STDDEV,
        F.sqrt("usual"),
        F.lit(1.0),
    )
    return (
        hour_spine.join(hourly_counts, ["hour", "kind"], "left")
        .withColumn("events", F.zeroifnull("count"))
        .withColumn("usual", F.median("events").over(baseline_window))
        .withColumn("score", residual / robust_stddev)
        .filter(F.abs("score") >= min_score)
        .withColumn("hour_start", F.timestamp_micros(F.col("hour") * to_micros(HOUR)))
        .select("hour_start", "kind", "events", "usual", "score")
    )


def find_product_type_mismatches(events: DataFrame, revisions: DataFrame) -> DataFrame:
    """Find product types logged on views and cart adds that differ from the catalog at event time.

    Each mismatch splits paths that belong together. ``events`` and ``products`` show its impact,
    and ``last_seen`` shows whether it is ongoing.
    """
    steps = filter_nonempty_ids(filter_timestamped(events), "product_id").filter(
        is_kind(VIEW, CART)
    )
    with_logged_type = steps.withColumn("logged_type", F.col("product_type"))
    return (
        with_catalog_types(with_logged_type, revisions)
        .filter(~F.col("logged_type").eqNullSafe(F.col("product_type")))
        .groupBy("logged_type", F.col("product_type").alias("catalog_type"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _json_type(value: Column) -> Column:
    type_map = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    spark_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.coalesce(
        F.try_element_at(type_map, F.substring(spark_type, 1, 3)), F.lit("number")
    )
