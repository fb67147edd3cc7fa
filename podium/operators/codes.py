"""Category dictionaries: text values to sorted integer codes.

A dictionary lists the distinct non-NULL values of a column and gives each its 0-based
rank in code-point order; text is compared exactly as stored, so case, spaces and
Unicode form all make different values. Applying a dictionary codes NULL and any
value missing from it as -1. Dictionaries are plain DataFrames, so they can be stored
next to a model and re-applied to new rows.

Ranking is distributed: values are bucketed by their leading characters (which keeps
code-point order) and ranked within buckets plus per-bucket offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.running import running_totals, text_prefix_bucket

MISSING_CODE = -1


def fit_codes(
    df: DataFrame, value: str, by: Sequence[str] = (), code: str = "code"
) -> DataFrame:
    """Dictionary ``(*by, value, code)`` of the distinct non-NULL ``value``s per ``by``."""
    by = list(by)
    values = (
        df.select(*by, value)
        .where(F.col(value).isNotNull())
        .distinct()
        .withColumn("_bucket", text_prefix_bucket(F.col(value)))
    )
    ranked = running_totals(values, by, [F.col(value)], "_bucket", ordinal="_rank")
    return ranked.select(*by, value, (F.col("_rank") - 1).cast("int").alias(code))


def apply_codes(
    df: DataFrame,
    dictionary: DataFrame,
    value: str,
    out: str,
    dictionary_value: str | None = None,
    code: str = "code",
) -> DataFrame:
    """Add ``out``: the code of ``df[value]`` in ``dictionary``, -1 when absent or NULL."""
    dict_value = dictionary_value or value
    lookup = dictionary.select(
        F.col(dict_value).alias("_code_value"), F.col(code).alias("_code")
    )
    joined = df.join(lookup, df[value] == lookup["_code_value"], "left")
    return joined.withColumn(
        out, F.coalesce(F.col("_code"), F.lit(MISSING_CODE)).cast("int")
    ).drop("_code_value", "_code")
