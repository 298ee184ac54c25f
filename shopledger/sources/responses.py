"""Parse landed product API responses and validate them against the product schema."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    to_json,
    when,
    xxhash64,
)

from shopledger.functions.json_values import (
    json_array_elements,
    json_type,
    cast_json_value,
    with_json_fields,
    with_parsed_json,
)
from shopledger.functions.times import to_utc_ntz

MIN_HTTP_ERROR_STATUS = 400

# (column name, JSON path in the product document, data type)
PRODUCT_FIELDS = (
    ("id", "id", "bigint"),
    ("title", "title", "string"),
    ("price", "price", "decimal(18,2)"),
    ("description", "description", "string"),
    ("category", "category", "string"),
    ("image", "image", "string"),
    ("rating_rate", "rating.rate", "double"),
    ("rating_count", "rating.count", "bigint"),
)


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file as one successful ``product_fetches`` row, using its modification time as the fetch time."""
    modified_at = col("_metadata.file_modification_time")
    return spark.read.text(input_dir, wholetext=True).select(
        xxhash64("_metadata.file_path", modified_at).alias("fetch_id"),
        to_utc_ntz(modified_at).alias("fetched_at"),
        lit(HTTPStatus.OK.value).alias("http_status"),
        col("value").alias("body"),
    )


def parse_responses(fetches: DataFrame) -> DataFrame:
    """Explode valid responses into one row per array element, and emit one row per failed response.

    ``reason`` is null for a valid document: an object with an integer id and a numeric price. Invalid
    elements are rejected individually and keep their array position (``place``) and ``raw`` text.
    """
    status = col("http_status")
    responses = with_parsed_json(fetches, "body", "json").withColumn(
        "elements", json_array_elements(col("json"))
    )
    failure_reason = (
        when(status.isNull(), "no_status")
        .when(status >= MIN_HTTP_ERROR_STATUS, "error_status")
        .when(col("json").isNull(), "bad_json")
        .when(col("elements").isNull(), "not_an_array")
    )
    is_failed = col("failure").isNotNull()
    exploded = responses.withColumn("failure", failure_reason).select(
        "fetch_id",
        "fetched_at",
        "failure",
        when(is_failed, col("body")).alias("failed_body"),
        posexplode(when(is_failed, array(lit(None))).otherwise(col("elements"))).alias(
            "index", "element"
        ),
    )
    exploded = with_json_fields(
        exploded, "element", {name: path for name, path, _ in PRODUCT_FIELDS}
    )
    element = col("element")
    fields = {
        name: cast_json_value(col(name), dtype) for name, _, dtype in PRODUCT_FIELDS
    }
    null_id_reason = when(json_type(element) == "object", "bad_id").otherwise(
        "not_an_object"
    )
    reason = coalesce(
        "failure",
        when(col("id").isNull(), null_id_reason).when(
            col("price").isNull(), "bad_price"
        ),
    )
    return exploded.withColumns(fields).select(
        "fetch_id",
        when(~is_failed, col("index") + 1).alias("place"),
        "fetched_at",
        *fields,
        reason.alias("reason"),
        when(reason.isNotNull(), coalesce("failed_body", to_json(element))).alias(
            "raw"
        ),
    )


def get_valid_documents(responses: DataFrame) -> DataFrame:
    return responses.where(col("reason").isNull()).drop("reason", "raw")


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    return responses.where(col("reason").isNotNull()).select(
        "fetch_id", "place", "fetched_at", "reason", "raw"
    )


def recency_key() -> Column:
    """Return a sort key that orders a product's documents from oldest to newest."""
    return struct("fetched_at", "fetch_id", "place")
