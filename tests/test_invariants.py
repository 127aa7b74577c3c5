"""Laws every run keeps: each input row lands in exactly one of its entity's
clean and quarantine tables, and results do not depend on partitioning."""

from collections import Counter

import pytest

from rowsieve.plans.entities import scanned, tag_all
from rowsieve.sources.landing import Landing, read_landing


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rows_are_conserved(spark, request, folder):
    landing = read_landing(spark, request.getfixturevalue(folder))
    tagged = tag_all(landing)
    for entity, scan in zip(("customers", "orders", "order_items"), scanned(landing)):
        frame = tagged.frame(entity)
        clean = frame.where("quarantine_reason is null").count()
        rejected = frame.where("quarantine_reason is not null").count()
        assert clean + rejected == scan.count() == frame.count()


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    landing = read_landing(spark, odd_dir)
    base = tag_all(landing)
    shuffled = Landing(
        customers=landing.customers.repartition(7),
        order_lines=landing.order_lines.repartition(5),
        order_items=landing.order_items.repartition(3),
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = tag_all(shuffled)
        for entity in ("customers", "orders", "order_items"):
            assert Counter(map(tuple, base.clean(entity).collect())) == Counter(map(tuple, other.clean(entity).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
