"""Running totals over a sorted key without a single-task window.

A window ordered over a whole group puts the group into one task, and a binary label,
one run or one global dictionary is exactly such a group. Here every row carries a
*bucket*: a value that never decreases along the processing order and is equal for
equal order keys. Running sums are taken within ``(group, bucket)`` windows, and each
bucket's offset comes from a small per-bucket count table (at most ``groups x buckets``
rows). The result equals the plain window's, but no task holds more than one bucket.

Buckets come from three places:

- ``with_quantile_bucket``: approximate quantiles of a numeric key, so each bucket holds
  about the same number of rows whatever the groups are (scores, ROC curves);
- a hash prefix, when the order is itself a hash (reproducible splits);
- a text prefix, which keeps code-point order (category dictionaries).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.joins import join_null_safe

# Target rows per (group, bucket) window partition, and the most buckets used.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 16_384


def quantile_splits(
    df: DataFrame,
    key: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> list[float]:
    """Bucket boundaries for ``key``: approximate quantiles, one bucket per about
    ``rows_per_bucket`` rows of ``df``.

    A row count decides how many buckets are needed; only then does one aggregation
    build a quantile sketch (combined map-side) for exactly those boundaries, which
    come back to the driver (at most ``max_buckets - 1`` numbers). ``df`` should be
    materialised, since it is read twice. Returns strictly increasing split points
    from -inf to +inf.
    """
    rows = df.count()
    wanted = min(max_buckets, max(1, math.ceil(rows / rows_per_bucket)))
    inner: list[float] = []
    if wanted > 1:
        fractions = [j / wanted for j in range(1, wanted)]
        accuracy = max(10_000, 20 * wanted)
        quantiles = df.agg(F.percentile_approx(F.col(key), fractions, accuracy)).first()[0] or []
        inner = sorted({float(q) for q in quantiles if q is not None and math.isfinite(q)})
    return [float("-inf"), *inner, float("inf")]


def with_quantile_bucket(
    df: DataFrame,
    key: str,
    out: str,
    descending: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Add ``out``, a bucket index monotone in ``key`` (bucket 0 holds the highest keys
    when ``descending``). Equal keys always share a bucket; the lookup is a binary
    search over the boundaries (MLlib ``Bucketizer``), so many buckets stay cheap."""
    splits = quantile_splits(df, key, rows_per_bucket, max_buckets)
    if len(splits) <= 2:
        return df.withColumn(out, F.lit(0))
    last = len(splits) - 2
    bucketed = Bucketizer(
        splits=splits, inputCol=key, outputCol=f"{out}_asc", handleInvalid="keep"
    ).transform(df)
    index = F.col(f"{out}_asc").cast("int")
    return bucketed.withColumn(out, (F.lit(last) - index) if descending else index).drop(f"{out}_asc")


def hex_prefix_bucket(hex_col: Column, digits: int = 5) -> Column:
    """Bucket from the leading hex digits of a hash string (16**digits buckets)."""
    return F.conv(F.substring(hex_col, 1, digits), 16, 10).cast("int")


def text_prefix_bucket(text_col: Column, chars: int = 2) -> Column:
    """Bucket from the leading characters of a text value; keeps code-point order."""
    return F.substring(text_col, 1, chars)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    bucket: str,
    sums: Sequence[str] = (),
    ordinal: str = "_ordinal",
) -> DataFrame:
    """Add inclusive running sums ``cum_<c>`` for each ``c`` in ``sums`` and a 1-based
    ``ordinal`` along ``order`` within each ``by`` group.

    ``bucket`` names a column that is non-decreasing along ``order`` within a group;
    rows tied on ``order`` must be in the same bucket. Ties inside a bucket are broken
    by ``order`` alone, so pass a total order when ordinals must be reproducible.
    """
    by = list(by)
    frame = Window.partitionBy(*by, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.select(
        "*",
        *[F.sum(c).over(frame).alias(f"_loc_{c}") for c in sums],
        F.count(F.lit(1)).over(frame).alias("_loc_n"),
    )
    totals = df.groupBy(*by, bucket).agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        F.count(F.lit(1)).alias("_tot_n"),
    )
    before = Window.partitionBy(*by).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *by,
        bucket,
        *[
            F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
            for c in sums
        ],
        F.coalesce(F.sum("_tot_n").over(before), F.lit(0)).alias("_off_n"),
    )
    joined = join_null_safe(local, offsets, [*by, bucket], "inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sums],
        (F.col("_loc_n") + F.col("_off_n")).alias(ordinal),
    )
    return out
