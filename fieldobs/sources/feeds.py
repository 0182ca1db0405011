"""Landed feed responses: status, body state and the observation objects inside a body.

A body is a JSON array of observation objects. It is parsed once per response into an array of maps and then
exploded, so every record of every response is its own row; nothing about a response passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import FEED_NOTABLE, FEED_RECENT, RECORD_COLUMNS

# Record keys whose JSON values are booleans; they are written as 'True' / 'False'.
FLAG_KEYS = ("obsValid", "obsReviewed", "locationPrivate")

_BODY_TYPE = "array<map<string,string>>"


def served(status: str | Column = "status_code") -> Column:
    """True exactly when the call was answered with status 200."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(200), F.lit(False))


def record_count(body: str | Column = "body") -> Column:
    """Number of elements when the body parses as a JSON array, else NULL."""
    return F.json_array_length(F.col(body) if isinstance(body, str) else body)


def feed_of(notable: str | Column = "notable") -> Column:
    """Snapshot name of a response's feed."""
    n = F.col(notable) if isinstance(notable, str) else notable
    return F.when(n, F.lit(FEED_NOTABLE)).when(~n, F.lit(FEED_RECENT))


def body_state(body: str | Column = "body") -> Column:
    """'null', 'empty', 'bad', 'no_records' or 'records'."""
    b = F.col(body) if isinstance(body, str) else body
    n = record_count(b)
    return (
        F.when(b.isNull(), F.lit("null"))
        .when(b == F.lit(""), F.lit("empty"))
        .when(n.isNull(), F.lit("bad"))
        .when(n == 0, F.lit("no_records"))
        .otherwise(F.lit("records"))
    )


def flag_text(v: Column) -> Column:
    """JSON booleans as 'True' / 'False'; other text unchanged."""
    return F.when(v == F.lit("true"), F.lit("True")).when(v == F.lit("false"), F.lit("False")).otherwise(v)


def value_text(key: str, v: Column) -> Column:
    return flag_text(v) if key in FLAG_KEYS else v


def counted_responses(responses: DataFrame) -> DataFrame:
    """Responses that count: status exactly 200 and a body that parses as a JSON array."""
    return responses.filter(served("status_code") & record_count("body").isNotNull())


def explode_records(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One row per array element of each counted response: ``keep`` columns, ``pos`` and the 13 keys as text.

    A string is its text, a number its decimal text, a boolean 'True' or 'False'; an absent key or JSON null is
    NULL; extra keys are ignored.
    """
    parsed = counted_responses(responses).select(*keep, F.from_json("body", _BODY_TYPE).alias("_objs"))
    exploded = parsed.select(*keep, F.posexplode("_objs").alias("pos", "_obj"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        *[value_text(k, F.col("_obj")[k]).alias(k) for k in RECORD_COLUMNS],
    )


def project_on_first_keys(responses: DataFrame) -> DataFrame:
    """One row per element and per key of the response's first element, in that element's key order.

    Keys of later elements that the first one lacks are dropped; a later element lacking a listed key gives NULL.
    """
    base = counted_responses(responses).filter(record_count("body") > 0)
    parsed = base.select(
        "response_id",
        F.json_object_keys(F.get_json_object("body", "$[0]")).alias("_keys"),
        F.from_json("body", _BODY_TYPE).alias("_objs"),
    )
    per_elem = parsed.select("response_id", "_keys", F.posexplode("_objs").alias("pos", "_obj"))
    per_key = per_elem.select("response_id", "pos", "_obj", F.posexplode("_keys").alias("key_pos", "key"))
    raw_value = F.col("_obj")[F.col("key")]
    value = F.when(F.col("key").isin(*FLAG_KEYS), flag_text(raw_value)).otherwise(raw_value)
    return per_key.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("key_pos").cast("int").alias("key_pos"),
        "key",
        value.alias("value"),
    )


def records_on_first_keys(responses: DataFrame) -> DataFrame:
    """One row per record of each response, with the columns of the response's first record: ``response_id``, ``notable``,
    ``names`` (those columns, in written order) and ``fields`` (their texts, NULL where the record lacks one)."""
    parsed = counted_responses(responses).select(
        "response_id",
        "notable",
        F.json_object_keys(F.get_json_object("body", "$[0]")).alias("names"),
        F.from_json("body", _BODY_TYPE).alias("_objs"),
    )
    each = parsed.filter(F.col("names").isNotNull()).select("response_id", "notable", "names", F.explode("_objs").alias("_obj"))

    def text(name: Column) -> Column:
        value = F.col("_obj")[name]
        return F.when(name.isin(*FLAG_KEYS), flag_text(value)).otherwise(value)

    return each.select("response_id", "notable", "names", F.transform("names", text).alias("fields"))


def responses_of_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed response bodies stored as files (one JSON array per file) as a response table.

    Each file becomes one served response whose ``response_id`` is its path, so :func:`explode_records` and the
    gates apply unchanged. Files are read whole, one row each (a file is one feed response).
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("response_id"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )
