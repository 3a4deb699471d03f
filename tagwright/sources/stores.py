"""Read a table that lies in several stores: catalog tables, Parquet, JSON lines and headed CSV.

Values are taken as they were written: null and the empty string stay apart, and line breaks,
quotes, backslashes, outer blanks and microseconds are kept.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, types as T
from pyspark.sql import functions as F

from .schemas import SchemaError, check_schema

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
BLANKS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n", "timestampFormat": TIMESTAMPS, **BLANKS}
JSON = {"timestampFormat": TIMESTAMPS}
#: Rows of a text store that are checked before it is read; later ones are checked while reading.
PROBED = 1000
#: Types that JSON may hold a column's values in.
JSON_TYPES = {"bigint": ("BIGINT",), "string": ("STRING",), "timestamp": ("STRING",)}


@dataclass(frozen=True)
class Store:
    """A catalog table (``format`` "table", ``location`` its name), or files of a format at a location."""

    format: str
    location: str


def write_store(df: DataFrame, store: Store) -> None:
    """Write ``df`` to files that ``read_store`` reads back unaltered."""
    options = {"csv": CSV, "json": JSON, "parquet": {}}[store.format]
    df.write.format(store.format).options(**options).save(store.location)


def read_store(spark: SparkSession, store: Store, schema: T.StructType) -> DataFrame:
    """The columns of ``schema``, in its order and types; other columns are left out.

    A store that lacks one, or holds another type, raises a SchemaError that names it.  In CSV
    and JSON, a value of another type beyond the first rows stops the read instead.
    """
    what = f"{store.format} {store.location}"
    if store.format == "table":
        return check_schema(spark.table(store.location), schema, what)
    if store.format == "parquet":
        return check_schema(spark.read.parquet(store.location), schema, what)
    if store.format == "json":
        _probe_json(spark, store.location, schema, what)
        return spark.read.schema(schema).options(**JSON, mode="FAILFAST").json(store.location)
    if store.format == "csv":
        return _read_csv(spark, store.location, schema, what)
    raise ValueError(f"unknown format {store.format!r}")


def _probe_json(spark: SparkSession, location: str, schema: T.StructType, what: str) -> None:
    """Check the first rows' columns and types; one that they all lack is looked for in all rows, as nulls may be left out."""
    lines = spark.read.text(location)
    found: dict[str, str] = {}
    for part in (lines.limit(PROBED), lines):
        text = part.agg(F.schema_of_variant_agg(F.try_parse_json("value"))).first()[0] or ""
        found = dict(re.findall(r"`?(\w+)`?: (\w+)", text))
        if not text.startswith("OBJECT") or all(f.name in found for f in schema):
            break
    if lines.isEmpty():
        return
    problems = [f"missing column {f.name!r}" for f in schema if f.name not in found]
    for f in schema:
        held, wanted = found.get(f.name, "VOID"), JSON_TYPES.get(f.dataType.simpleString())
        if wanted and held != "VOID" and held not in wanted:
            problems.append(f"column {f.name!r} is {held}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaError(f"{what}: " + "; ".join(problems))


def _read_csv(spark: SparkSession, location: str, schema: T.StructType, what: str) -> DataFrame:
    # Unquoted nothing is null and "" the empty string; a null mark that no text can equal keeps them apart.
    options = {**CSV, "multiLine": "true", "nullValue": uuid.uuid4().hex, "emptyValue": "", "mode": "FAILFAST"}
    header = spark.read.options(**options).csv(location).columns
    if not header and spark.read.text(location).isEmpty():
        return spark.createDataFrame([], schema)
    missing = [f"missing column {f.name!r}" for f in schema if f.name not in header]
    if missing:
        raise SchemaError(f"{what}: " + "; ".join(missing))
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    first = spark.read.schema(as_text).options(**options).csv(location).limit(PROBED)
    others = [f for f in schema if not isinstance(f.dataType, T.StringType)]
    wrong = [F.min(F.when(F.col(f.name).try_cast(f.dataType).isNull(), F.col(f.name))).alias(f.name) for f in others]
    row = first.agg(*wrong).first() if wrong else ()
    problems = [f"column {f.name!r} holds {v!r}, expected {f.dataType.simpleString()}" for f, v in zip(others, row) if v is not None]
    if problems:
        raise SchemaError(f"{what}: " + "; ".join(problems))
    types = {f.name: f.dataType for f in schema}
    typed = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    return spark.read.schema(typed).options(**options).csv(location).select(*schema.names)


def read_stores(spark: SparkSession, stores: list[Store], schema: T.StructType) -> DataFrame:
    """All rows of all stores, with ``source`` the format of the store that a row came from."""
    parts = [read_store(spark, s, schema).withColumn("source", F.lit(s.format)) for s in stores]
    return reduce(DataFrame.union, parts)
