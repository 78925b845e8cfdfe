"""Build the feature table, which has one row per order, available teacher and contact note."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsieve.functions.codes import any_flag_set, presence_flag
from leadsieve.operators.joins import (
    SaltCounts,
    frequent_keys,
    lookup,
    split_by_key_bitmap,
)
from leadsieve.rules import AVAILABILITY_FLAGS, MISSING_NOTE, TEACHER_ATTRIBUTES
from leadsieve.sources.sizes import source_fits_broadcast

# Weight column: the number of feature table rows that a source row contributes to.
WEIGHT_COL = "feature_rows"


def build_teacher_features(teachers: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per teacher with the id, the model attributes, any extra columns and `has_photo`."""
    flagged = teachers.withColumn("has_photo", presence_flag(F.col("photo_path")))
    return flagged.selectExpr(
        "id", *TEACHER_ATTRIBUTES, *extra_columns, "has_photo"
    ).distinct()


def filter_available_links(links: DataFrame) -> DataFrame:
    """Keep the links whose teacher can accept the order or be assigned to it."""
    return links.filter(any_flag_set(AVAILABILITY_FLAGS))


def find_skewed_link_keys(links: DataFrame) -> dict[str, SaltCounts]:
    """Find the skewed order and teacher keys of the available links, for reuse across joins on the same links."""
    join_keys = "order_id", "teacher_id"
    return {
        key: (
            {}
            if source_fits_broadcast(links)
            else frequent_keys(filter_available_links(links), [key])
        )
        for key in join_keys
    }


@dataclass(frozen=True)
class FeatureSources:
    """Feature table inputs: deduplicated prepared orders (labelled or not), prepared teachers and raw links.

    `order_ids` is a cheap-to-compute DataFrame containing the `id` of every order, such as the raw orders.
    `frequent_keys` optionally holds the result of `find_skewed_link_keys`; otherwise each join samples the links
    as needed.

    The feature table repeats each order and each teacher once per link. Column statistics can therefore be computed
    from the weighted source rows, without running the wide join or scanning its output.
    """

    orders: DataFrame
    teachers: DataFrame
    links: DataFrame
    order_ids: DataFrame
    frequent_keys: Mapping[str, SaltCounts] = field(default_factory=dict)

    def offers(self) -> DataFrame:
        """Return the feature rows without teacher attributes, which many jobs do not need.

        Null notes are filled after deduplication, so they are not merged with notes that equal the fill value.
        """
        joined = self._join_links(self.orders, table_keys=self.order_ids)
        return joined.fillna(MISSING_NOTE, ["contact_result"])

    def rows(self) -> DataFrame:
        """Return the feature rows. Orders with no available teacher are dropped; unknown teachers get null attributes."""
        offers = self.offers()
        teachers = self.teachers.withColumnRenamed("id", "teacher_id")
        row_keys = self.frequent_keys.get(
            "teacher_id", filter_available_links(self.links)
        )
        joined = lookup(offers, teachers, ["teacher_id"], row_keys=row_keys)
        return joined.selectExpr(*dict.fromkeys([*offers.columns, *teachers.columns]))

    @cached_property
    def weighted_links(self) -> DataFrame:
        """The orders' distinct available links, weighted by `feature_rows`. Null notes are not filled."""
        return self._join_links(
            self.orders.groupBy("id").agg(F.count("*").alias(WEIGHT_COL))
        )

    @cached_property
    def weighted_orders(self) -> DataFrame:
        """All order rows, weighted by `feature_rows`. The weight is 0 for orders with no available teacher."""
        link_counts = self.weighted_links.groupBy("id").agg(
            F.count("*").alias(WEIGHT_COL)
        )
        return lookup(self.orders, link_counts, ["id"], row_keys=self.order_ids).fillna(
            0, [WEIGHT_COL]
        )

    @cached_property
    def weighted_teachers(self) -> DataFrame:
        """Each `teacher_id` in the feature table with its `feature_rows` weight and attributes (null if unknown)."""
        row_counts = self.weighted_links.groupBy("teacher_id").agg(
            F.sum(WEIGHT_COL).alias(WEIGHT_COL)
        )
        return row_counts.join(
            self.teachers.withColumnRenamed("id", "teacher_id"), "teacher_id", "left"
        )

    def _join_links(
        self, orders: DataFrame, table_keys: DataFrame | None = None
    ) -> DataFrame:
        """Join each order row on `id` to its distinct available (`teacher_id`, `contact_result`) pairs."""
        links = filter_available_links(self.links).selectExpr(
            "order_id AS id", "teacher_id", "contact_result"
        )
        candidates = (
            links
            if source_fits_broadcast(links)
            else split_by_key_bitmap(links, self.order_ids, "id")[0]
        )
        row_keys = self.frequent_keys.get("order_id", links)
        joined = lookup(
            candidates,
            orders,
            ["id"],
            "inner",
            distinct=True,
            row_keys=row_keys,
            table_keys=table_keys,
        )
        return joined.selectExpr(*orders.columns, "teacher_id", "contact_result")
