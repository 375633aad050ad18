"""Skew handling: joins that tolerate hot keys, and range splitting of hot groups into slices."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from depthline.session import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    LARGEST_GROUP_ROWS,
    cached,
    checkpointed,
    get_setting,
    get_shuffle_partitions,
)

Order = Sequence[Column | str]

_SAMPLES_PER_HOT_GROUP = 200
_SLICES_PER_SHARE = 16
_CUTS_PER_NODE = 1024
_WORD_BYTES = 8
_SALT_COLUMN = "_lookup_salt"


def _sample_fraction(rows: DataFrame) -> float:
    return min(
        1.0, _SAMPLES_PER_HOT_GROUP / get_setting(rows.sparkSession, HOT_GROUP_ROWS)
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(kind, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in kind
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, kind.elementType),
        )
    else:
        payload_bytes = (
            F.octet_length(value)
            if isinstance(kind, StringType | BinaryType)
            else F.lit(0)
        )
    return F.zeroifnull(payload_bytes) + _WORD_BYTES


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would overload a shuffle partition; there are fewer of them than partitions."""
    fraction = _sample_fraction(rows)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    key_counts = (
        rows.sample(fraction, seed=0)
        .select(F.xxhash64(*keys).alias("key"))
        .rollup("key")
        .count()
    )
    candidates = key_counts.where(
        F.col("count") > fraction * get_setting(rows.sparkSession, HOT_GROUP_ROWS)
    )
    top_counts = dict(candidates.orderBy(F.desc("count")).take(num_partitions + 1))
    total_count = top_counts.pop(None, 0)
    return [
        key for key, count in top_counts.items() if count > total_count / num_partitions
    ]


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries, even if floating-point sums round differently."""

    def normalize_field(field: StructField) -> Column:
        value = F.col("`" + field.name.replace("`", "``") + "`")
        return value.cast("float") if isinstance(field.dataType, DoubleType) else value

    return F.hash(
        *[
            normalize_field(field)
            for field in rows.schema
            if "map<" not in field.dataType.simpleString()
        ]
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, whose size is estimated once to choose a safe join strategy.

    Tables within `spark.depthline.broadcastBytes` are broadcast. Larger ones use a sort-merge
    join, with the fact side's hot keys salted across all partitions.
    """

    rows: DataFrame
    fits_broadcast: bool
    is_empty: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        lookup_df = checkpointed(rows)
        size_bytes = (
            lookup_df.agg(
                F.sum(_estimate_bytes(F.struct("*"), lookup_df.schema))
            ).first()[0]
            or 0
        )
        return cls(
            lookup_df,
            size_bytes <= get_setting(rows.sparkSession, BROADCAST_BYTES),
            size_bytes == 0,
        )

    def select(self, *columns: Column | str) -> Lookup:
        """Select or rename columns without re-estimating the table size."""
        return Lookup(self.rows.select(*columns), self.fits_broadcast, self.is_empty)

    def attach_to(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `facts` to this lookup table on `keys`; `how` is `inner` or `left`."""
        keys = list(keys)
        if self.fits_broadcast:
            return facts.join(F.broadcast(self.rows), keys, how)
        hot_keys = _find_hot_keys(facts, keys)
        if not hot_keys:
            return facts.join(self.rows.hint("merge"), keys, how)
        num_salts = F.when(
            F.xxhash64(*keys).isin(hot_keys), get_shuffle_partitions(facts.sparkSession)
        ).otherwise(1)
        salted_facts = facts.withColumn(
            _SALT_COLUMN, F.pmod(_row_hash(facts), num_salts)
        )
        salted_lookup = self.rows.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_facts.join(
            salted_lookup.hint("merge"), [*keys, _SALT_COLUMN], how
        ).drop(_SALT_COLUMN)


def _place(order: Order) -> Column:
    columns = [F.col(column) if isinstance(column, str) else column for column in order]
    return F.struct(*[column.alias(f"_{i}") for i, column in enumerate(columns)])


@dataclass(frozen=True)
class _BoundaryTier:
    """One tier of range boundaries (`_cuts`), keyed by `_group` at the root and by `_group` and `_node` below it.

    `widest` is the maximum number of boundaries in any node.
    """

    nodes: Lookup
    widest: int

    @classmethod
    def of(cls, rows: DataFrame) -> _BoundaryTier:
        nodes = Lookup.of(rows)
        return cls(nodes, nodes.rows.agg(F.max(F.size("_cuts"))).first()[0] or 0)

    def descend(self, rows: DataFrame) -> DataFrame:
        """Advance each row's `_node` to the child whose range contains its sort key, `_place`.

        Each row must already be joined to its current node's `_cuts`.
        """
        rows = rows.withColumn("_passed", F.lit(0))
        offset = F.col("_passed")
        # An unrolled binary search stays in codegen, which avoids copying the boundary array for every row.
        for step in (2**power for power in reversed(range(self.widest.bit_length()))):
            reaches_boundary = F.get("_cuts", offset + step - 1) <= F.col("_place")
            rows = rows.withColumn(
                "_passed", F.when(reaches_boundary, offset + step).otherwise(offset)
            )
        return rows.withColumn(
            "_node", F.col("_node") * (self.widest + 1) + offset
        ).drop("_cuts", "_passed")


@dataclass(frozen=True)
class HotGroups:
    """The groups by `keys` that are too large for one task, and the range boundaries used to split them.

    Both are estimated from a sample. This is safe because they affect only partitioning, never results, and are
    checkpointed, so task retries are deterministic. They are never collected to the driver. A group that needs
    more than about a thousand boundaries uses multiple tiers, each subdividing the slices of its parent tier.
    """

    keys: Sequence[str]
    tiers: Sequence[_BoundaryTier]

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], order: Order
    ) -> HotGroups | None:
        """Detect hot groups in `rows` and sample range boundaries along `order`; return None if no group is hot.

        A group is hot if its row count exceeds `spark.depthline.hotGroupRows` and also exceeds either the average
        per shuffle partition or `spark.depthline.largestGroupRows`. Slices average 1/16 of that threshold.
        """
        spark = rows.sparkSession
        fraction = _sample_fraction(rows)
        sample_columns = F.xxhash64(*keys).alias("_group"), _place(order).alias(
            "_place"
        )
        with cached(rows.sample(fraction, seed=0).select(*sample_columns)) as sample:
            sizes = sample.groupBy("_group").agg(
                (F.count("*") / fraction).alias("rows")
            )
            total_rows, max_group_rows = (
                size or 0 for size in sizes.agg(F.sum("rows"), F.max("rows")).first()
            )
            partition_rows = min(
                total_rows / get_shuffle_partitions(spark),
                get_setting(spark, LARGEST_GROUP_ROWS),
            )
            threshold = max(partition_rows, get_setting(spark, HOT_GROUP_ROWS))
            if max_group_rows <= threshold:
                return None
            slice_rows, hot_groups = threshold / _SLICES_PER_SHARE, cls(keys, [])
            bounds = F.sort_array(F.collect_set("_place")).alias("_cuts")
            for height in reversed(
                range(math.ceil(math.log(max_group_rows / slice_rows, _CUTS_PER_NODE)))
            ):
                tier_fraction = min(
                    1.0, 1 / (fraction * slice_rows * _CUTS_PER_NODE**height)
                )
                # Spark samples partition n with seed + n, so the seeds of different samples must be far apart.
                tier_sample = sample.sample(tier_fraction, seed=(height + 1) << 32)
                if hot_groups.tiers:
                    nodes = (
                        hot_groups._descend(tier_sample)
                        .dropna(subset="_node")
                        .groupBy("_group", "_node")
                        .agg(bounds)
                    )
                else:
                    roots = sizes.where(F.col("rows") > threshold).join(
                        tier_sample.groupBy("_group").agg(bounds), "_group", "left"
                    )
                    nodes = roots.select(
                        "_group", F.coalesce("_cuts", F.array()).alias("_cuts")
                    )
                hot_groups = cls(keys, [*hot_groups.tiers, _BoundaryTier.of(nodes)])
        return hot_groups

    def sliced(
        self, rows: DataFrame, slice_column: str, *order: Column | str
    ) -> DataFrame:
        """Return the rows in hot groups, adding `slice_column`: a slice ID that increases with `order`."""
        keyed_df = rows.withColumns(
            {"_group": F.xxhash64(*self.keys), "_place": _place(order)}
        )
        return self._descend(keyed_df).select(
            *rows.columns, F.col("_node").alias(slice_column)
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that belong to a hot group."""
        keyed_df = rows.withColumn("_group", F.xxhash64(*self.keys))
        return (
            self.tiers[0]
            .nodes.select("_group")
            .attach_to(keyed_df, ["_group"])
            .drop("_group")
        )

    def outside(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a hot group."""
        roots = self.tiers[0].nodes.select("_group", F.lit(True).alias("_is_hot"))
        flagged_df = roots.attach_to(
            rows.withColumn("_group", F.xxhash64(*self.keys)), ["_group"], "left"
        )
        return flagged_df.where(F.col("_is_hot").isNull()).drop("_group", "_is_hot")

    def _descend(self, df: DataFrame) -> DataFrame:
        root, *lower_tiers = self.tiers
        df = root.descend(
            root.nodes.attach_to(df, ["_group"]).withColumn(
                "_node", F.lit(0).cast("long")
            )
        )
        for tier in lower_tiers:
            df = tier.descend(tier.nodes.attach_to(df, ["_group", "_node"], "left"))
        return df
