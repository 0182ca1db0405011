"""Jobs that release observations: a map export that hides private places, and repairs of rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..operators import clean as C
from ..operators import geo as G
from ..schema import RECORD_COLUMNS, TYPED_SCHEMA
from ..session import work_path
from ..sinks.files import write_table
from .observations import raw


def public_rows(records: DataFrame) -> DataFrame:
    """Mapped observations of raw ``records`` without the names and exact points of private places.

    A place is private once any of its records says so, even one that cleaning sets aside; a record without a place
    id goes by its own flag. Private rows keep their point rounded down to a tenth of a degree.
    """
    says_private = F.lower(strip_ws("locationPrivate")) == "true"
    hidden = records.filter(says_private & (F.col("locId") != "")).select("locId", F.lit(True).alias("_hidden")).distinct()
    rows = G.with_geography(C.typed_observations(records)).filter(F.col("geography").isNotNull())
    own = F.col("locId").isNull() & F.coalesce("locationPrivate", F.lit(False))
    marked = rows.join(hidden, "locId", "left").withColumn("private", F.coalesce("_hidden", F.lit(False)) | own)

    def shown(c: str):
        return F.when(~F.col("private"), F.col(c)).alias(c)

    def place(c: str):
        exact = F.col(f"geography.{c}")
        return F.when(F.col("private"), F.floor(exact * 10).cast("double") / 10).otherwise(exact).alias(c)

    return marked.select(
        "speciesCode", "comName", "obsDt", "howMany", shown("locId"), shown("locName"), place("lat"), place("lng"), "private"
    )


def public_map_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the observations for a public map, private places hidden; returns the export read back."""
    path = work_path(spark, "public_map")
    export = public_rows(raw(spark, data_dir))
    write_table(export, path, "overwrite")
    return spark.read.schema(export.schema).parquet(path)


def repair_rejects(rejects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of those ``rejects`` that only known spellings kept from typing, and the others as they were.

    Known are dates written month first (``07/28/2024``, perhaps with a time), a count of ``X`` (seen, not counted)
    and whole counts with zeros after the point.
    """
    date, count = strip_ws("obsDt"), strip_ws("howMany")
    month_first = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})((?: [0-9]{2}:[0-9]{2})?)$"
    whole = r"^([+-]?[0-9]+)\.0+$"
    respelt = rejects.withColumn("_was", F.struct(*rejects.columns)).withColumns(
        {
            "obsDt": F.when(date.rlike(month_first), F.regexp_replace(date, month_first, "$3-$1-$2$4")).otherwise(F.col("obsDt")),
            "howMany": F.when(F.upper(count) == "X", None)
            .when(count.rlike(whole), F.regexp_extract(count, whole, 1))
            .otherwise(F.col("howMany")),
        }
    )
    checked = C.expression_fence(C.with_typing(respelt, keep=("_was",)))
    repaired = checked.filter(F.col("failed_column").isNull()).select(*RECORD_COLUMNS)
    return repaired, checked.filter(F.col("failed_column").isNotNull()).select("_was.*")


def rejects_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append repaired rows to a typed table and store the rest with their failing column; returns the repaired rows."""
    base = work_path(spark, "repair")
    repaired, left = repair_rejects(C.rejects_of(raw(spark, data_dir)))
    write_table(repaired, f"{base}/observations", "append")
    write_table(left, f"{base}/rejects", "append")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{base}/observations")
