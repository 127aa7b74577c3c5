import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from rowsieve.schemas import RAW_CUSTOMERS, RAW_ORDER_ITEMS, RAW_ORDER_LINES


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rowsieve-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


# Invented rows that pass every rule; each case overrides what it is about.
DEFAULT_CUSTOMER = {
    "customer_id": "31",
    "email": "mira@garden.test",
    "full_name": "Mira Okoye",
    "signup_date": "2023-04-02",
    "country_code": "NG",
    "is_active": "1",
    "source_file": "2023-04/customers.csv",
}
DEFAULT_ORDER = {
    "order_id": 7001,
    "customer_id": 31,
    "order_ts": "2023-08-01T21:30:00-03:00",
    "status": "shipped",
    "total_amount": 18.75,
    "currency": "NGN",
}
DEFAULT_ITEM = {
    "order_id": "7001",
    "line_no": "4",
    "sku": "TR-01",
    "quantity": "3",
    "unit_price": "6.25",
    "category": "Trowels",
    "source_file": "2023-08/items.csv",
}


def customer_records(spark, *overrides):
    rows = [{**DEFAULT_CUSTOMER, **o} for o in overrides]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_CUSTOMERS.fields) for r in rows], RAW_CUSTOMERS)


def order_lines(spark, *lines):
    """Order lines: each entry is either a dict of overrides (rendered as JSON)
    or a raw JSON text line."""
    import json

    out = []
    for entry in lines:
        text = entry if isinstance(entry, str) else json.dumps({**DEFAULT_ORDER, **entry})
        out.append(("orders.jsonl", text))
    return spark.createDataFrame(out, RAW_ORDER_LINES)


def item_records(spark, *overrides):
    rows = [{**DEFAULT_ITEM, **o} for o in overrides]
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_ORDER_ITEMS.fields) for r in rows], RAW_ORDER_ITEMS)
