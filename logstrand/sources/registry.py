"""Schema registry: Avro record schemas by numeric id.

Jobs resolve writer and reader schemas while the plan is built: the
registry is read once on the driver and turned into column expressions.
A registry holds schema metadata, one row per registered schema, not data.
A schema that the decoder cannot read is left out of the writers' schemas,
so only its own records are quarantined.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.functions.avro import RecordSchema, parse_schema
from logstrand.sources.topics import SCHEMA_REGISTRY, read_table

# Registry subjects and ids used by the account jobs.
ACCOUNT_SUBJECT = "crm.accounts.cdc-value"
NAME_COUNTER_ID = 11
ID_NAME_COUNTER_ID = 12
TRIPLE_ID = 13


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    deleted: bool
    text: str
    schema: RecordSchema | None


def registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCHEMA_REGISTRY)


def load_registry(registry: DataFrame) -> dict[int, RegisteredSchema]:
    """Collect a registry table into ``{schema_id: RegisteredSchema}``; ``schema`` is None where it cannot be decoded."""
    out = {}
    for r in registry.select("schema_id", "subject", "version", "deleted", "schema_json").collect():
        out[int(r.schema_id)] = RegisteredSchema(
            int(r.schema_id), r.subject, int(r.version), bool(r.deleted), r.schema_json, decodable_schema(r.schema_json)
        )
    return out


def decodable_schema(text: str) -> RecordSchema | None:
    """The parsed record schema, or None if it is no record or holds itself."""
    try:
        return parse_schema(text)
    except ValueError:
        return None


def writer_schemas(registry: dict[int, RegisteredSchema]) -> dict[int, RecordSchema]:
    """Every registered id whose records can be decoded (deleted versions included)."""
    return {k: v.schema for k, v in registry.items() if v.schema is not None}


def schema_for(registry: dict[int, RegisteredSchema], schema_id: int) -> RecordSchema:
    if schema_id not in registry or registry[schema_id].schema is None:
        raise KeyError(f"schema id {schema_id} is not registered or cannot be decoded")
    return registry[schema_id].schema


def registered_ids(registry: DataFrame) -> DataFrame:
    return registry.select(F.col("schema_id").cast("int").alias("schema_id")).distinct()


_CACHE: dict[tuple[str, str, float], dict[int, RegisteredSchema]] = {}


def load(spark: SparkSession, data_dir: str) -> dict[int, RegisteredSchema]:
    """The registry of ``data_dir``, read once per application and registry file version."""
    path = os.path.join(data_dir, f"{SCHEMA_REGISTRY}.parquet")
    try:
        stamp = os.path.getmtime(path)
    except OSError:
        return load_registry(registry_table(spark, data_dir))
    key = (spark.sparkContext.applicationId, path, stamp)
    if key not in _CACHE:
        _CACHE[key] = load_registry(registry_table(spark, data_dir))
    return _CACHE[key]
