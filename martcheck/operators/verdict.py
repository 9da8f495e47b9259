"""The verdict row every check returns.

``status`` is PASS, FAIL (the data differs) or ERROR (the check could not be evaluated). ``code``
is NULL on a pass, otherwise COUNT_MISMATCH, ROW_MISMATCH, SCHEMA_MISMATCH, MISSING_FILE,
NUM_COLUMNS_MISMATCH, BAD_INPUT or the engine's error condition. ``source_value`` and
``target_value`` are the two scalars of a count check and otherwise the sizes of the two sides;
``source_only`` and ``target_only`` count what only one side has. ``reason`` is text for people.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERDICT_COLUMNS = ["status", "code", "source_value", "target_value", "source_only", "target_only"]
VERDICT_SCHEMA = (
    "status string, code string, source_value bigint, target_value bigint, "
    "source_only bigint, target_only bigint, reason string"
)

PASS, FAIL, ERROR = "PASS", "FAIL", "ERROR"


def verdict_columns(status: Column, code: Column, source_value: Column, target_value: Column,
                    source_only: Column, target_only: Column, reason: Column) -> list[Column]:
    """The seven verdict columns, with their names and types."""
    return [
        status.cast("string").alias("status"),
        code.cast("string").alias("code"),
        source_value.cast("bigint").alias("source_value"),
        target_value.cast("bigint").alias("target_value"),
        source_only.cast("bigint").alias("source_only"),
        target_only.cast("bigint").alias("target_only"),
        reason.cast("string").alias("reason"),
    ]


def error_verdict(spark: SparkSession, code: str, reason: str,
                  source_value: int | None = None, target_value: int | None = None) -> DataFrame:
    """A one-row ERROR verdict known before any data is read."""
    return spark.createDataFrame(
        [(ERROR, code, source_value, target_value, None, None, reason)], VERDICT_SCHEMA
    )


def error_code(exc: BaseException) -> str:
    """The engine's error condition of ``exc`` (such as TABLE_OR_VIEW_NOT_FOUND), else its type."""
    if isinstance(exc, PySparkException):
        getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
        condition = getter() if getter else None
        if condition:
            return condition.split(".")[0]
    return type(exc).__name__
