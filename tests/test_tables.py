"""Partitioned tables, the table store, federation, hashing and streaming restarts."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.functions.hashing import bcrypt, bcrypt_hash, bcrypt_verify
from starmart.operators.quality import ConstraintViolation
from starmart.schemas import SALES_DATA
from starmart.sources.store import TableStore


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def sales(spark, rows):
    return spark.createDataFrame(rows, SALES_DATA.struct())


def test_store_publishes_all_or_nothing(spark):
    store = TableStore(spark, fresh("store"))
    store.write("t", spark.createDataFrame([(1,)], "a int"))
    staged = store.stage("t", spark.createDataFrame([(2,)], "a int"))
    assert [r["a"] for r in TableStore(spark, store.root).read("t").collect()] == [1]
    store.publish([staged])
    assert [r["a"] for r in TableStore(spark, store.root).read("t").collect()] == [2]


def stored_months(table) -> set[str]:
    """Months for which the table has files on storage."""
    return {f.split("sale_month=")[1][:10] for f in table.read().inputFiles()}


def test_bcrypt_vector_and_salts(spark):
    assert bcrypt("U*U", setting=b"$2a$05$CCCCCCCCCCCCCCCCCCCCC.") == \
        "$2a$05$CCCCCCCCCCCCCCCCCCCCC.E5YPO9kmyuRGyh0XouQYb4YMJKvyOeW"
    # Made-up passwords for the test, including an empty one, a NULL and one past 72 bytes.
    long_pw = "ä" * 50
    df = spark.createDataFrame([(1, "same"), (2, "same"), (3, ""), (4, None), (5, long_pw)],
                               "id int, password string")
    got = {r["id"]: r["h"] for r in df.select("id", bcrypt_hash(F.col("password")).alias("h")).collect()}
    assert got[4] is None
    assert got[1] != got[2] and all(got[i].startswith("$2a$06$") and len(got[i]) == 60 for i in (1, 2, 3, 5))
    assert bcrypt_verify("same", got[1]) and bcrypt_verify("same", got[2]) and bcrypt_verify("", got[3])
    assert bcrypt_verify(long_pw, got[5]) and bcrypt_verify(long_pw + "tail", got[5])


def test_store_create_append_and_alter(spark):
    from pyspark.sql import types as T

    from starmart.operators.changes import alter_table, insert_rows

    store = TableStore(spark, fresh("store"))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    assert store.create_table("people", schema).count() == 0
    # Invented names for the test.
    store.append("people", spark.createDataFrame([(1, "Ada")], "id int, name string"))
    store.append("people", spark.createDataFrame([("Ben", 2)], "name string, id long"))
    assert store.create_table("people", schema).count() == 2
    again = TableStore(spark, store.root).read("people")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "Ada"), (2, "Ben")]
    wider = alter_table(again, {"active": F.lit(True)}, key=["id"])
    assert wider.columns == ["id", "name", "active"] and wider.where("active").count() == 2
    with pytest.raises(ConstraintViolation):
        alter_table(insert_rows(again, spark.createDataFrame([(2, "Cy")], "id long, name string")),
                    key=["id"])
