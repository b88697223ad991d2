"""Readers bind columns by name and pass options on."""

import os

from pyspark.sql.types import StructType

from martwright.functions.parsing import parse_timestamp
from martwright.operators import facts
from martwright.sources.schemas import TRIP_CSV_FIELDS
from martwright.sources.tables import load_seed, read_source, read_trip_csv


def test_files_with_different_headers_keep_their_own_column_order(spark, scratch_dir):
    files = {"a b.csv": "trip_id,fare_amount,tip_amount\n1,10.00,1.00\n", "c.csv": "tip_amount,trip_id,fare_amount\n2.00,2,20.00\n3.00,3,30.00\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, name), "w") as out:
            out.write(text)
    rows = read_trip_csv(spark, scratch_dir).orderBy("trip_id").collect()
    assert [(r["trip_id"], r["fare_amount"], r["tip_amount"]) for r in rows] == [
        ("1", "10.00", "1.00"), ("2", "20.00", "2.00"), ("3", "30.00", "3.00"),
    ]
    assert [r["line_number"] for r in rows] == [1, 1, 2]


def test_reader_options_and_seed(spark, scratch_dir):
    schema = StructType.fromDDL("zone_id int, zone_name string")
    path = os.path.join(scratch_dir, "zones.csv")
    with open(path, "w") as out:
        out.write("zone_name;zone_id\nA/B;1\n")
    found = read_source(spark, path, schema, "csv", {"header": "true", "sep": ";"}).collect()
    with open(path, "w") as out:
        out.write('zone_name,zone_id\n"A ""x"", B",1\n')
    assert [tuple(r) for r in found] == [(1, "A/B")]
    assert [tuple(r) for r in load_seed(spark, path, schema).collect()] == [(1, 'A "x", B')]


def test_timestamps_name_a_real_moment(spark):
    texts = ["2024-1-5 3:04:05", "0000-01-05 03:00:00", "2024-01-05 03:00:00\n", "2024-02-30 03:00:00"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_timestamp("t").isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False, False]


def test_items_repeat_as_both_their_keys_are_ambiguous(spark):
    columns = "order_id string, customer_id string, product_id string, order_purchase_timestamp timestamp_ntz"
    rest = [c for c in facts.ORDER_FACT_COLUMNS if c not in ("order_id", "customer_id", "product_id", "date_id")]
    items = spark.createDataFrame([("o1", "c1", "p1", None), ("o2", "c1", "p2", None), ("o2", "c1", "p2", None)], columns)
    items = items.selectExpr("*", *(f"1 as {c}" for c in rest))
    customers = spark.createDataFrame([("c1",), ("c1",)], "customer_id string")
    products = spark.createDataFrame([("p1",), ("p1",), ("p1",), ("p2",)], "product_id string")
    dates = spark.createDataFrame([], "date_id string, full_date date")
    fact = facts.order_fact(items, customers, products, dates).groupBy("order_id").count().collect()
    assert {r["order_id"]: r["count"] for r in fact} == {"o1": 6, "o2": 4}


def test_trip_files_with_many_column_orders_are_one_scan(spark, tmp_path):
    """Every file has its own column order; the plan must not grow with their number."""

    def read(n):
        for i in range(n):
            order = TRIP_CSV_FIELDS[i % 8 :] + TRIP_CSV_FIELDS[: i % 8]
            if i >= 8:
                order = order[::-1]
            (tmp_path / f"{n}").mkdir(exist_ok=True)
            lines = [order, [f"{c}-{i}" for c in order], [f"{c}-{i}" for c in order[:3]]]
            (tmp_path / f"{n}" / f"{i:02d}.csv").write_text("\n".join(",".join(line) for line in lines))
        return read_trip_csv(spark, str(tmp_path / f"{n}"))

    few, many = read(2), read(16)
    scans = [df._jdf.queryExecution().optimizedPlan().collectLeaves().size() for df in (few, many)]
    assert scans[0] == scans[1]
    rows = many.collect()
    assert len(rows) == 32
    for row in rows:
        i = int(row["source_file"][-6:-4])
        values = [row[c] for c in TRIP_CSV_FIELDS]
        assert {v for v in values if v} <= {f"{c}-{i}" for c in TRIP_CSV_FIELDS}
        assert all(v is None or v.startswith(f"{c}-") for c, v in zip(TRIP_CSV_FIELDS, values))
        assert sum(v is not None for v in values) == (8 if row["line_number"] == 1 else 3)
