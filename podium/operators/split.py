"""Reproducible stratified train/test splits and balanced class weights.

The exact split gives every class its exact quota: with n rows, ``n_test =
ceil(test_fraction * n)``; the training slots are shared among classes by largest
remainder (ties to the lower label), and each class's test rows are its first rows in
the order of ``md5("<seed>:<key>")``, then key. Membership therefore depends only on
the seed and the row key, never on partitioning, row order or reruns.

Ranking a class is a running count over the hash order; since the hash is uniform, its
five leading hex digits make about a million equal buckets per class, so the count
never needs a window that holds a whole class. Quotas come from a per-class table of at most one row
per class, computed inside the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.operators.running import hex_prefix_bucket
from podium.session import checkpointed

TRAIN, TEST = "train", "test"


def split_hash(key: str | Column, seed: int) -> Column:
    """Hex md5 of ``"<seed>:<key>"``: the order in which a class fills its test quota."""
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def class_quotas(
    df: DataFrame, label: str, test_fraction: float = 0.25, classes: Sequence[object] = ()
) -> DataFrame:
    """Per class: ``n_c``, ``train_c`` and ``test_c`` of the exact split.

    Fails the job (``raise_error``) if any class has fewer than two rows. ``classes`` names
    the classes that must be there, since one without rows can't be seen in ``df``.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    if classes:
        kind = df.schema[label].dataType
        expected = df.sparkSession.range(1).select(
            F.explode(F.array(*[F.lit(c).cast(kind) for c in classes])).alias(label), F.lit(0).cast("long").alias("n_c")
        )
        counts = counts.unionByName(expected).groupBy(label).agg(F.sum("n_c").alias("n_c"))
    everything = Window.partitionBy()
    n = F.sum("n_c").over(everything)
    n_test = F.ceil(F.lit(float(test_fraction)) * n)
    n_train = n - n_test
    quotas = counts.select(
        label,
        "n_c",
        F.min("n_c").over(everything).alias("_smallest"),
        (n_train * F.col("n_c")).alias("_share"),
        n.alias("_n"),
        n_train.alias("_n_train"),
    )
    quotas = quotas.select(
        "*",
        F.expr("_share DIV _n").alias("_base"),
        F.pmod(F.col("_share"), F.col("_n")).alias("_remainder"),
    )
    leftover = F.col("_n_train") - F.sum("_base").over(everything)
    by_remainder = Window.orderBy(F.col("_remainder").desc(), F.col(label).asc())
    quotas = quotas.select(
        "*",
        leftover.alias("_leftover"),
        F.row_number().over(by_remainder).alias("_turn"),
    )
    train_c = F.col("_base") + F.when(F.col("_turn") <= F.col("_leftover"), 1).otherwise(0)
    guarded = F.when(
        F.col("_smallest") < 2,
        F.raise_error(F.lit("stratified split: every class needs at least two rows")),
    ).otherwise(train_c)
    return quotas.select(
        label,
        F.col("n_c").cast("long"),
        guarded.cast("long").alias("train_c"),
        (F.col("n_c") - guarded).cast("long").alias("test_c"),
    )


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: float = 0.25,
    seed: int = 42,
    split_col: str = "split",
    materialize: bool = True,
    classes: Sequence[object] = (),
) -> DataFrame:
    """``df`` plus ``split_col`` ('train' or 'test') with exact per-class sizes.

    ``key`` must be unique per row. The quota table has one row per class, which is
    the only thing broadcast. ``classes`` names the classes that must have rows. The rows feed three branches (class counts, per-bucket
    offsets, ranks); with ``materialize`` they are checkpointed first so an expensive
    input is computed once. Pass ``materialize=False`` for input that is already cheap
    to read.
    """
    if materialize:
        df = checkpointed(df)
    quotas = class_quotas(df, label, test_fraction, classes).select(label, "test_c")
    hashed = df.withColumn("_h", split_hash(key, seed)).withColumn(
        "_hb", hex_prefix_bucket(F.col("_h"))
    )
    boundary = F.broadcast(_test_boundary(hashed, quotas, label, key))
    place = F.struct(F.col("_h"), F.col(key).alias("_k"))
    joined = hashed.join(boundary, label, "inner")
    return joined.select(
        *df.columns,
        F.when(place <= F.col("_last"), F.lit(TEST)).otherwise(F.lit(TRAIN)).alias(split_col),
    )


def _test_boundary(hashed: DataFrame, quotas: DataFrame, label: str, key: str) -> DataFrame:
    """Per class, the last test row's ``_last`` (hash, key); NULL without test rows.

    Rows are counted per hash bucket; only the bucket in which a class's quota ends is
    ranked, so no row outside these buckets is shuffled.
    """
    earlier = Window.partitionBy(label).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    sizes = hashed.groupBy(label, "_hb").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    quota = F.col("test_c")
    edges = sizes.join(F.broadcast(quotas), label).where(
        (F.col("_before") < quota) & (quota <= F.col("_before") + F.col("_n"))
    ).select(label, "_hb", (quota - F.col("_before")).alias("_need"))
    inside = Window.partitionBy(label).orderBy("_h", key)
    ranked = hashed.join(F.broadcast(edges), [label, "_hb"]).withColumn("_pos", F.row_number().over(inside))
    last = ranked.where(F.col("_pos") == F.col("_need")).select(
        label, F.struct(F.col("_h"), F.col(key).alias("_k")).alias("_last")
    )
    return quotas.select(label).join(last, label, "left")


def approximate_split(
    df: DataFrame, key: str, test_fraction: float = 0.25, seed: int = 42, split_col: str = "split"
) -> DataFrame:
    """A shuffle-free split: a row is 'test' when its seeded hash falls in the lowest
    ``test_fraction`` of the hash range. Each class's test count is binomial around
    ``test_fraction * n_c`` (standard deviation below ``0.5 * sqrt(n_c)``)."""
    scale = 1 << 52
    position = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale)).cast("double") / scale
    return df.withColumn(
        split_col,
        F.when(position < F.lit(float(test_fraction)), F.lit(TEST)).otherwise(F.lit(TRAIN)),
    )


def balanced_weights(
    split_df: DataFrame, label: str, split_col: str = "split"
) -> DataFrame:
    """Per class: ``train_rows`` and ``weight = n_train / (classes * train_rows)``.

    Counted on training rows only, so every class carries the same total weight and
    the weights sum to the number of training rows.
    """
    counts = (
        split_df.where(F.col(split_col) == TRAIN)
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("train_rows"))
    )
    everything = Window.partitionBy()
    total = F.sum("train_rows").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(
        label,
        "train_rows",
        (total.cast("double") / (classes * F.col("train_rows")).cast("double")).alias("weight"),
    )


def with_weights(
    df: DataFrame, weights: DataFrame, label: str, weight_col: str = "weight"
) -> DataFrame:
    """Attach each row's class weight; the weight table has one row per class."""
    small = weights.select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(small), label, "left")
