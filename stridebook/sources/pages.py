"""Parse raw responses from the activity service.

Response bodies are parsed as variants, which preserve each value's JSON type, so a mistyped field
or an invalid array element does not invalidate the rest of its page.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from stridebook.functions.clock import parse_timestamp_ntz
from stridebook.operators.ranking import top_n_per_group
from stridebook.session import setting
from stridebook.sinks.tables import materialize

# Activity schema: maps each column to its JSON field and SQL type.
LOG_FIELDS = {
    "activity_id": ("id", "bigint"),
    "start_date": ("start_date", "timestamp_ntz"),
    "start_date_local": ("start_date_local", "timestamp_ntz"),
    "type": ("type", "string"),
    "distance": ("distance", "double"),
    "moving_time": ("moving_time", "bigint"),
}
ACTIVITY_FIELDS = LOG_FIELDS | {"activity_name": ("name", "string")}
# Additional fields used by the analyses but not by the training log.
DETAIL_FIELDS = {
    "elapsed_time": ("elapsed_time", "bigint"),
    "total_elevation_gain": ("total_elevation_gain", "double"),
    "average_heartrate": ("average_heartrate", "double"),
    "workout_type": ("workout_type", "bigint"),
}
OBSERVATION_KEY = ["athlete_id", "activity_id"]
OBSERVATION_ORDER = ["fetched_at", "page_id", "place"]
REJECT_COLUMNS = {
    "page_id": "bigint",
    "athlete_id": "bigint",
    "fetched_at": "timestamp_ntz",
    "place": "int",
    "reason": "string",
    "rejected": "string",
}

# JSON allows duplicate keys (the last value wins), but variants reject them by default. Spark reads
# this setting during both planning and execution, so pages are parsed and materialized in one step.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_PAGE_KEY = ["page_id", "athlete_id", "fetched_at"]
# Intermediate extraction types. Any JSON value casts to string, but only strings cast to binary.
_RAW_TYPES = {
    "bigint": "variant",
    "double": "variant",
    "string": "binary",
    "timestamp_ntz": "binary",
}


def page_outcomes(pages: DataFrame) -> DataFrame:
    """Materialize each page's ``outcome`` without exploding its activities."""
    with setting(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        return materialize(
            _with_elements(pages, "struct<>").select(*_PAGE_KEY, "outcome")
        )


def _with_elements(pages: DataFrame, element_type: str) -> DataFrame:
    """Deduplicate pages and add ``outcome`` and, for 'ok' pages, ``elements`` of the given SQL type.

    Parsing a body costs far more than shuffling it, so duplicates are dropped first. That shuffle
    also distributes pages evenly across tasks, regardless of the input partitioning.
    """
    status = col("http_status")
    body = col("response_body")

    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the body in an
    # array with its hash as a sentinel, which is the second element only if the body is one value.
    sentinel = xxhash64(body)
    wrapped_body = try_parse_json(concat(lit("["), body, lit(","), sentinel, lit("]")))
    elements = when(
        try_variant_get("sealed", "$[1]", "bigint") == sentinel,
        try_variant_get("sealed", "$[0]", f"array<{element_type}>"),
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == 401, "unauthorized")
        .when(status == 429, "rate_limited")
        .when(status != 200, "http_error")
        .when(isnull("elements"), "malformed")
        .otherwise("ok")
    )
    return (
        pages.select(*_PAGE_KEY, status, body)
        .distinct()
        .withColumn("sealed", when(status == 200, wrapped_body))
        .withColumn("elements", elements)
        .withColumn("outcome", outcome)
    )


def parse_pages(
    pages: DataFrame,
    schema: dict = ACTIVITY_FIELDS,
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Parse pages into one row per array element, or a single row for a page with no elements.

    Each row has its page's ``outcome``, the zero-based array index ``place`` and the schema's
    fields. ``rejected`` holds the body of a page that is not 'ok', or the JSON of an element without
    an integer id. Returns the output of ``store``, which materializes the rows and may narrow or
    aggregate them first.
    """
    with setting(pages.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF, "true"):
        return store(_parse_with_schema(pages, schema))


def log_pages(pages: DataFrame) -> DataFrame:
    """Run ``parse_pages`` with only the training log's fields, dropping ``rejected``."""
    return parse_pages(pages, LOG_FIELDS, lambda df: materialize(df.drop("rejected")))


def _parse_with_schema(pages: DataFrame, schema: dict) -> DataFrame:
    raw_ddl = ", ".join(
        f"{field}: {_RAW_TYPES[dtype]}" for field, dtype in schema.values()
    )
    fields = {
        name: _cast_field(col("raw")[field], dtype)
        for name, (field, dtype) in schema.items()
    }
    element = variant_get("sealed", concat(lit("$[0]["), "place", lit("]")), "variant")
    rejected = when(isnull("activity_id"), coalesce(to_json(element), "unusable_body"))
    return (
        _with_elements(pages, f"struct<{raw_ddl}>")
        .withColumn("unusable_body", when(isnull("elements"), col("response_body")))
        .select("*", posexplode_outer("elements").alias("place", "raw"))
        .withColumns(fields)
        .select(*_PAGE_KEY, "outcome", "place", *schema, rejected.alias("rejected"))
    )


def activity_observations(parsed_df: DataFrame) -> DataFrame:
    """Return one row per occurrence of an activity on a valid page."""
    return parsed_df.filter("activity_id IS NOT NULL").drop("outcome", "rejected")


def latest_observations(observations: DataFrame) -> DataFrame:
    """Return the entire latest observation row for each athlete and activity."""
    return top_n_per_group(
        observations, OBSERVATION_KEY, [desc(name) for name in OBSERVATION_ORDER]
    )


def rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid pages and elements without an id, with the rejection reason and payload."""
    reason = when(col("outcome") == "ok", "without_id").otherwise(col("outcome"))
    invalid_df = parsed_df.filter("outcome != 'ok' OR rejected IS NOT NULL")
    return invalid_df.withColumn("reason", reason).select(*REJECT_COLUMNS)


def _cast_field(value: Column, dtype: str) -> Column:
    """Cast a raw field to its declared type, returning null if its JSON type does not match."""
    if dtype == "bigint":
        return when(schema_of_variant(value) == "BIGINT", value.try_cast(dtype))
    if dtype == "double":
        return when(
            ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast(dtype)
        )
    text = value.cast("string")
    return parse_timestamp_ntz(text) if dtype == "timestamp_ntz" else text
