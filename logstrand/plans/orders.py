"""Orders as nested Avro records: one record holds an order, its buyer and its lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.avro import parse_schema
from logstrand.functions.binary import long_to_bytes
from logstrand.functions.framing import decode_framed, frame_header
from logstrand.functions.nested import encode_nested
from logstrand.session import new_run_dir
from logstrand.sources.topics import read_table
from logstrand.streaming import sinks

ORDER_ID = 21
ORDER = parse_schema(
    """{"type": "record", "name": "order", "fields": [
        {"name": "order_key", "type": "long"},
        {"name": "buyer", "type": ["null", "long", "string"]},
        {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "line", "fields": [
            {"name": "number", "type": ["null", "int"]},
            {"name": "part", "type": ["null", "long"]},
            {"name": "quantity", "type": ["null", "double"]}]}}},
        {"name": "flags", "type": {"type": "map", "values": "long"}}]}"""
)


def order_documents(orders: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: order_key, buyer, lines and flags.

    The buyer is the customer's name, or the customer's key where there is no name. Lines ascend by
    number, part and quantity; flags count the lines of each return flag. Repeated rows of
    ``lines`` count once.
    """
    line = F.struct(
        F.col("l_linenumber").cast("int").alias("number"),
        F.col("l_partkey").cast("long").alias("part"),
        F.col("l_quantity").cast("double").alias("quantity"),
    )
    held = lines.distinct().groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sort_array(F.collect_list(line)).alias("lines"), F.collect_list("l_returnflag").alias("all_flags")
    )
    names = customers.select(F.col("c_custkey").alias("o_custkey"), "c_name")
    joined = orders.select("o_orderkey", "o_custkey").join(names, "o_custkey", "left").join(held, "o_orderkey", "left")
    has_name, all_flags = F.col("c_name").isNotNull(), F.coalesce("all_flags", F.array().cast("array<string>"))
    key = F.when(~has_name, F.col("o_custkey").cast("long"))
    kinds = F.array_sort(F.array_distinct(all_flags))
    return joined.select(
        F.col("o_orderkey").cast("long").alias("order_key"),
        F.when(has_name | key.isNotNull(), F.struct(key.alias("member0"), F.col("c_name").alias("member1"))).alias("buyer"),
        F.coalesce("lines", F.array().cast("array<struct<number:int,part:bigint,quantity:double>>")).alias("lines"),
        F.map_from_arrays(
            kinds, F.transform(kinds, lambda k: F.size(F.filter(all_flags, lambda f: f == k)).cast("long"))
        ).alias("flags"),
    )


def publish_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each order as a framed, nested Avro record; the result is decoded from the written topic."""
    orders, lines, customers = (read_table(spark, data_dir, t) for t in ("orders", "lineitem", "customer"))
    documents = order_documents(orders, lines, customers)
    records = encode_nested(documents, ORDER, header=frame_header(ORDER_ID))
    topic = f"{new_run_dir(spark, 'order-documents')}/topic"
    sinks.write_batch_parquet(records.select(long_to_bytes("order_key").alias("key"), "value"), topic, 0)
    back = decode_framed(spark.read.parquet(sinks.batch_path(topic, 0)), "value", {ORDER_ID: ORDER})
    return back.select(
        "record.order_key", "record.buyer", "record.lines", F.map_entries("record.flags").alias("flags"), "value"
    )
