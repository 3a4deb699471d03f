"""Tables in several formats are read back value for value, and wrong stores are named."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from tagwright.sources.schemas import SchemaError
from tagwright.sources.stores import Store, read_store, read_stores, write_store

SCHEMA = T.StructType().add("id", T.LongType()).add("a", T.StringType()).add("b", T.StringType()).add("at", T.TimestampType())
AT = dt.datetime(2023, 5, 6, 7, 8, 9, 123456, tzinfo=dt.timezone.utc)
TEXTS = [
    None, "", " ", " outer \t", "a\r\nb", "\n", "\r", "a\rb", 'say "hi"', '"', "\\", "\\N", 'x\\"y\\', "null", "nan", "a,b", "#c", "é 漢 😀  ", "{}",
]
ROWS = [(i, a, TEXTS[-i], AT if i % 3 else None) for i, a in enumerate(TEXTS)]


def key(row):
    return str(tuple(row))


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_every_format_keeps_every_value(spark, rows, tmp_path):
    table = Store("table", f"t_{uuid.uuid4().hex}")
    rows.write.option("path", str(tmp_path / "table")).saveAsTable(table.location)
    stores = [Store(x, str(tmp_path / x)) for x in ("json", "csv", "parquet")]
    for store in stores:
        write_store(rows.repartition(2), store)
    for store in [table, *stores]:
        got = read_store(spark, store, SCHEMA)
        assert got.schema == rows.schema and sorted(got.collect(), key=key) == sorted(rows.collect(), key=key), store.format
    empty = [Store(x, str(tmp_path / f"empty-{x}")) for x in ("json", "csv", "parquet")]
    for store in empty:
        write_store(rows.limit(0), store)
    both = read_stores(spark, [table, *stores, *empty], SCHEMA)
    assert {r["source"]: r["count"] for r in both.groupBy("source").count().collect()} == dict.fromkeys(["table", "json", "csv", "parquet"], len(ROWS))


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_wrong_stores_are_named(spark, rows, tmp_path, fmt):
    write_store(rows.drop("b"), Store(fmt, str(tmp_path / "short")))
    with pytest.raises(SchemaError, match="short: missing column 'b'"):
        read_store(spark, Store(fmt, str(tmp_path / "short")), SCHEMA)
    write_store(rows.selectExpr("'x' as id", "a", "b", "at"), Store(fmt, str(tmp_path / "typed")))
    with pytest.raises(SchemaError, match="typed: column 'id'"):
        read_store(spark, Store(fmt, str(tmp_path / "typed")), SCHEMA)
