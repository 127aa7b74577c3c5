import pytest
from rowsieve.sources.store import PublishedState, TableStore


def test_publish_requires_the_expected_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish(("a",), 0)
    with pytest.raises(RuntimeError):
        store.publish(("b",), 0)
    assert store.state() == PublishedState(1, ("a",))


def test_unpublished_staging_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    spark.createDataFrame([(1,)], "order_id bigint").write.parquet(store.staged_path("r1", "orders"))
    assert store.read_table("orders").count() == 0
