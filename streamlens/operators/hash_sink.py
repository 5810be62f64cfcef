"""Key-value hash publishing: ``(hash_key, field) -> value``, latest write wins.

Values are absolute (totals, names, last readings), so writing a batch twice is harmless.  Within
a set of writes the latest per field is one hash aggregate (``max_by`` over the write order) with
map-side combining.  ``streaming.tables.UpsertTable`` keeps the published state durably;
``redis_writer`` publishes the same rows to a Redis server from the executors, one pipelined call per
partition.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_COLUMNS = ["hash_key", "field", "value"]


def hash_writes(df: DataFrame, hash_key: str | Column, field: Column, value: Column,
                order: list[Column] | None = None) -> DataFrame:
    """Writes ``hash_key, field, value`` (value as text) with an optional ``_order`` column."""
    hk = F.lit(hash_key) if isinstance(hash_key, str) else hash_key
    cols = [hk.alias("hash_key"), field.alias("field"), value.cast("string").alias("value")]
    if order is not None:
        cols.append(F.struct(*order).alias("_order"))
    return df.select(*cols)


def composite_field(k1: Column, k2: Column, sep: str = "_") -> Column:
    """The field of a two-key metric: ``k1 + sep + k2`` with no escaping (so ``("a_b", "c")`` and
    ``("a", "b_c")`` share a field, as plain concatenation makes them)."""
    return F.concat(k1.cast("string"), F.lit(sep), k2.cast("string"))


def latest_per_field(writes: DataFrame, keep_order: bool = False) -> DataFrame:
    """The state after applying ``writes`` in ``_order``: one row per ``(hash_key, field)``.

    With ``keep_order`` its ``_order`` stays, so that states of several batches can be merged.
    """
    if "_order" not in writes.columns:
        return writes.select(*HASH_COLUMNS).dropDuplicates(["hash_key", "field"])
    return (writes.groupBy("hash_key", "field")
            .agg(F.max_by("value", "_order").alias("value"), *([F.max("_order").alias("_order")] if keep_order else [])))


def redis_writer(host: str, port: int = 6379, db: int = 0, password_env: str = "REDIS_PASSWORD",
                 timeout_s: float = 5.0, client_factory=None):
    """A ``foreachPartition`` function that sets ``hash_key.field = value`` in Redis.

    Host is required, port defaults to 6379 and database to 0; the password comes from the
    environment variable ``password_env``.  One connection and one pipelined round trip per
    partition.  ``client_factory(host, port, db, password, timeout)`` may supply another client.
    """
    if not host:
        raise ValueError("a Redis host is required")

    def write_partition(rows):
        password = os.environ.get(password_env)
        if client_factory is not None:
            client = client_factory(host, port, db, password, timeout_s)
        else:
            import redis  # imported on the executor; optional dependency
            client = redis.Redis(host=host, port=port, db=db, password=password,
                                 socket_timeout=timeout_s)
        pipe = client.pipeline(transaction=False)
        n = 0
        for r in rows:
            pipe.hset(r["hash_key"], r["field"], r["value"])
            n += 1
            if n % 10_000 == 0:
                pipe.execute()
        pipe.execute()

    return write_partition
