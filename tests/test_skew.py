"""Hot keys: one email, one customer and one group of exact copies each hold
about a third of the rows. Results are checked against a brute-force version."""

import datetime as dt
import json
import random
from collections import Counter

from rowsieve.plans.entities import CUSTOMERS, ORDERS, clean_rows, tag_customers, tag_orders
from rowsieve.schemas import RAW_CUSTOMERS, RAW_ORDER_LINES
from rowsieve.sources.landing import scan_customers, scan_order_lines


def made_up_customers(n=600, seed=11):
    # Made-up customer records for the test.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        kind = i % 3
        if kind == 0:
            email = "hot@example.com" if i % 2 else " HOT@Example.com "
            day = dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randrange(400))
            cid = rnd.choice([str(i), "", f"{i}.0"])
        elif kind == 1:
            email, day, cid = "copy@example.com", dt.date(2022, 5, 5), "77"
        else:
            email, day, cid = f"user{i}@example.com", dt.date(2023, 3, 1), str(i)
        rows.append((cid, email, "Name", day.isoformat(), "za", "true", "customers.csv"))
    return rows


def brute_force_clean(rows):
    def parsed_id(text):
        try:
            value = float(text)
        except ValueError:
            return None
        return int(value) if value.is_integer() else None

    best = {}
    for r in rows:
        email = r[1].strip().lower()
        key = (r[3], parsed_id(r[0]) is None, parsed_id(r[0]) or 0, r)
        if email not in best or key < best[email][0]:
            best[email] = (key, r)
    return Counter((parsed_id(r[0]), e) for e, (_, r) in best.items())


def test_hot_email_and_copies_keep_one_winner_each(spark):
    rows = made_up_customers()
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        df = spark.createDataFrame(rows, RAW_CUSTOMERS).repartition(6)
        clean = clean_rows(tag_customers(scan_customers(df)), CUSTOMERS)
        got = Counter((r.customer_id, r.email) for r in clean.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == brute_force_clean(rows)
    assert sum(1 for _, e in got if e == "hot@example.com") == 1
    assert sum(1 for _, e in got if e == "copy@example.com") == 1


def test_hot_customer_orders_all_match(spark):
    lines = []
    for i in range(900):
        cid = 1 if i % 3 == 0 else (i + 1000 if i % 3 == 1 else 99999)
        lines.append(("orders.jsonl", json.dumps({
            "order_id": i, "customer_id": cid, "order_ts": "2024-01-01T00:00:00Z",
            "status": "placed", "total_amount": 1.0, "currency": "ZAR"})))
    parents = spark.createDataFrame([(1,)] + [(i + 1000,) for i in range(1, 900, 3)], "customer_id int")
    tagged = tag_orders(scan_order_lines(spark.createDataFrame(lines, RAW_ORDER_LINES)), parents)
    reasons = Counter(r.quarantine_reason for r in tagged.collect())
    assert reasons == Counter({None: 600, "missing_customer_fk": 300})
    assert clean_rows(tagged, ORDERS).where("customer_id = 1").count() == 300
