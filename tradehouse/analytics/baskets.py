"""Market basket analysis of SKU co-purchases. A basket is the set of SKUs in an order."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
)

from tradehouse.functions.money import coalesce_zero, safe_ratio
from tradehouse.operators.joins import join_skewed
from tradehouse.operators.ranking import top_n
from tradehouse.session import materialize

DEFAULT_BULK_SIZE = 512


class Baskets:
    """Exact SKU co-occurrence counts that scale to very large baskets.

    SKU pairs are enumerated only for *ordinary* orders (fewer than ``bulk_size`` lines), which
    bounds the fan-out per line. *Bulk* orders are counted through equivalence classes: SKUs that
    appear in the same bulk baskets form one class, and only classes are paired. An order for the
    whole catalogue thus reduces to one class. ``bulk_size`` affects performance, not results.
    """

    def __init__(self, events: DataFrame, bulk_size: int = DEFAULT_BULK_SIZE) -> None:
        lines = events.select("order_id", "sku_id").dropna()
        bulk_orders = materialize(
            lines.groupBy("order_id").count().where(col("count") >= bulk_size)
        )
        self._ordinary = materialize(
            join_skewed(lines, bulk_orders, "order_id", how="left_anti")
            .groupBy("order_id")
            .agg(sort_array(collect_set("sku_id")).alias("skus"))
        )
        self._bulk_count = bulk_orders.count()
        bulk_lines = join_skewed(
            lines, bulk_orders, "order_id", how="left_semi"
        ).distinct()
        basket_sizes = bulk_lines.groupBy("order_id").agg(F.count("*").alias("size"))
        bulk_members = join_skewed(bulk_lines, basket_sizes, "order_id")
        bulk_members = (
            materialize(bulk_members) if self.has_bulk else bulk_members.limit(0)
        )

        #: One row per order and SKU, with the ``size`` of the basket.
        self.members = bulk_members.union(
            self._ordinary.select("order_id", explode("skus"), size("skus"))
        )
        self._bulk = bulk_members.where("size > 1")
        self._bulk_size = bulk_size
        self._ordinary_pairs = _count_pairs(self._ordinary)

    def of_skus_in(self, min_orders: int) -> "Baskets":
        """Return the baskets filtered to SKUs that appear in at least ``min_orders`` orders."""
        frequent_skus = self.sku_orders().where(col("orders") >= min_orders)
        members = join_skewed(self.members, frequent_skus, "sku_id", how="left_semi")
        return Baskets(materialize(members), self._bulk_size)

    @property
    def has_bulk(self) -> bool:
        """Whether any bulk order exists. If not, equivalence classes are not computed."""
        return self._bulk_count > 0

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self._ordinary.count() + self._bulk_count

    def sku_orders(self) -> DataFrame:
        """Return the number of ``orders`` containing each SKU."""
        return self.members.groupBy("sku_id").agg(F.count("*").alias("orders"))

    def top_partners(self, top: int) -> DataFrame:
        """Return each SKU's top co-purchased SKUs by shared orders, with ``partner_rank``."""
        ordering = [desc("shared_orders"), "other_id"]
        candidates = self._ordinary_pairs
        if self.has_bulk:
            # Bulk-only partners rank the same for every SKU in a class, so rank once per class.
            # Take one extra row because a SKU may appear among its own class's top partners.
            lowest_ids = top_n(
                self._classes.drop("ids"), ["class"], ["sku_id"], top + 1, "place"
            )
            class_skus = lowest_ids.groupBy("class").agg(
                collect_list("sku_id").alias("firsts")
            )
            partners = self._class_pairs(class_skus).select(
                "class", "shared_orders", explode("firsts").alias("other_id")
            )
            candidates = self._with_bulk(
                top_n(partners, ["class"], ordering, top + 1, "place")
            )
        return top_n(candidates, ["sku_id"], ordering, top, "partner_rank")

    def pairs_sharing(self, min_orders: int) -> DataFrame:
        """Return SKU pairs with at least ``min_orders`` shared orders, in both directions."""
        is_frequent = col("shared_orders") >= min_orders
        if not self.has_bulk:
            return self._ordinary_pairs.where(is_frequent)
        bulk_pairs = (
            self._class_pairs()
            .where(is_frequent)
            .join(self._other_classes(), "other_class")
        )
        return self._with_bulk(bulk_pairs).where(is_frequent)

    def partner_counts(self) -> DataFrame:
        """Count each SKU's co-purchased SKUs as ``partners``, omitting SKUs with none."""
        if not self.has_bulk:
            return self._ordinary_pairs.groupBy("sku_id").agg(
                F.count("*").alias("partners")
            )
        class_partners = (
            self._class_pairs(self._classes.groupBy("class").count())
            .groupBy("class")
            .agg((F.sum("count") - 1).alias("partners"))
        )
        bulk = join_skewed(self._classes, class_partners, "class")
        non_bulk = (
            self._listed_pairs().where("bulk_orders = 0").withColumn("partners", lit(1))
        )
        combined = bulk.select("sku_id", "partners").union(
            non_bulk.select("sku_id", "partners")
        )
        return combined.groupBy("sku_id").agg(F.sum("partners").alias("partners"))

    @cached_property
    def _classes(self) -> DataFrame:
        """Each SKU's sorted bulk order ``ids`` and their hash, which is its class key."""
        order_ids = sort_array(collect_list("order_id"))
        class_key = md5(order_ids.cast("string")).alias("class")
        return materialize(
            self._bulk.groupBy("sku_id").agg(class_key, order_ids.alias("ids"))
        )

    def _other_classes(self) -> DataFrame:
        return self._classes.drop("ids").toDF("other_id", "other_class")

    def _class_pairs(self, other_attrs: DataFrame | None = None) -> DataFrame:
        """Count bulk baskets containing both ``class`` and ``other_class`` as ``shared_orders``.

        Each pair is emitted only from its first shared basket, with its final count. Callers can
        therefore aggregate map-side without shuffling or storing the pairs. To allow this, the
        ``other_attrs`` columns for ``other_class`` are joined before pairing.
        """
        class_orders = self._classes.select("class", "ids").distinct()
        class_orders = class_orders.withColumn("order_id", explode("ids"))
        # Salt the join key to spread a basket with many classes across tasks.
        num_salts = lit(32)
        left = class_orders.withColumn("salt", pmod(F.hash("class"), num_salts))
        right = (
            class_orders
            if other_attrs is None
            else class_orders.join(other_attrs, "class")
        )
        right = right.withColumnsRenamed({"class": "other_class", "ids": "other_ids"})
        right = right.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        shared_ids = array_intersect("ids", "other_ids")
        return (
            left.join(right, ["order_id", "salt"])
            .where(shared_ids[0] == col("order_id"))
            .withColumn("shared_orders", size(shared_ids).cast("long"))
            .drop("order_id", "salt", "ids", "other_ids")
        )

    def _listed_pairs(self) -> DataFrame:
        """Return pairs from ordinary baskets with their count of shared ``bulk_orders``."""
        pairs = join_sku_columns_to_pairs(
            self._ordinary_pairs, self._classes.drop("class"), "left"
        )
        shared_count = array_size(array_intersect("ids", "other_ids"))
        return pairs.withColumn("bulk_orders", coalesce_zero(shared_count))

    def _with_bulk(self, class_partners: DataFrame) -> DataFrame:
        """Add bulk counts to ordinary pairs and merge in ``class_partners`` expanded to SKUs."""
        pair_keys = ["sku_id", "other_id"]
        total = col("shared_orders") + col("bulk_orders")
        ordinary_pairs = self._listed_pairs().select(
            *pair_keys, total.alias("shared_orders")
        )
        bulk_pairs = join_skewed(self._classes, class_partners, "class").where(
            "sku_id != other_id"
        )
        combined = ordinary_pairs.union(bulk_pairs.select(*ordinary_pairs.columns))
        return combined.groupBy(*pair_keys).agg(
            F.max("shared_orders").alias("shared_orders")
        )


def _count_pairs(baskets: DataFrame) -> DataFrame:
    """Count each unordered SKU pair once, then emit its total in both directions."""
    later_skus = F.slice("skus", col("place") + 2, size("skus"))
    counts = (
        baskets.select(posexplode("skus").alias("place", "low"), "skus")
        .select("low", explode(later_skus).alias("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_orders"))
    )
    symmetric_pairs_expr = "stack(2, low, high, high, low) AS (sku_id, other_id)"
    return counts.selectExpr(symmetric_pairs_expr, "shared_orders")


def join_sku_columns_to_pairs(
    pairs: DataFrame, sku_attrs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``sku_attrs`` to both SKUs of each pair, prefixing the second set with ``other_``."""
    renames = {name: f"other_{name}" for name in sku_attrs.columns} | {
        "sku_id": "other_id"
    }
    joined = join_skewed(pairs, sku_attrs, "sku_id", how=how)
    return join_skewed(
        joined, sku_attrs.withColumnsRenamed(renames), "other_id", how=how
    )


def sku_companions(baskets: Baskets, top: int = 5) -> DataFrame:
    """Return the SKUs most often bought with each SKU, breaking ties by lowest id.

    ``confidence`` is the fraction of the SKU's baskets that contain the companion. ``lift`` is
    confidence divided by the companion's support across all baskets.
    """
    confidence = safe_ratio(col("shared_orders"), col("orders"))
    return join_sku_columns_to_pairs(
        baskets.top_partners(top), baskets.sku_orders()
    ).select(
        "sku_id",
        col("partner_rank").alias("companion_rank"),
        col("other_id").alias("companion_sku_id"),
        "shared_orders",
        confidence.alias("confidence"),
        (confidence / safe_ratio(col("other_orders"), lit(baskets.count))).alias(
            "lift"
        ),
    )
