"""Keeping current rows of cumulative deliveries in a stored table.

Each micro-batch is reduced to its newest row per key and merged with the
stored rows of the key buckets it touches.  A key's bucket never changes, so
whatever else changes in a row, the table holds it once.  The merged rows are
written beside the old ones and become current in a last, small step, so a
replayed batch, a stop at any point, or a fetch arriving after a newer one
leaves the same table.

That step also notes which scopes (such as leagues and seasons) the batch
touched.  The rows it replaced are gone from then on, so if the job stops before
the scopes' results are refreshed, the replayed batch finds them in the note.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.current import latest_rows
from touchline.sinks.versions import PART, current_note, read_parts, replace_parts
from touchline.storage import shared_root

KEY_BUCKETS = 64


def key_bucket(keys: Sequence[str], buckets: int = KEY_BUCKETS):
    """A stable bucket of the key, as text."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("string")


def merge_latest(batch: DataFrame, table: str, keys: Sequence[str], order_by: str, batch_id: int = 0,
                 scope: Sequence[str] = ()) -> list[tuple]:
    """Merge a batch into the table at ``table``.

    Returns the values of the ``scope`` columns in the batch's rows and in those they
    replaced, also when the batch was merged before and is now replayed.
    """
    spark = batch.sparkSession
    shared_root(spark)
    fresh = latest_rows(batch, keys, order_by).withColumn(PART, key_bucket(keys)).checkpoint()
    touched = {r.part for r in fresh.select(PART).distinct().collect()}
    stored = read_parts(spark, table, fresh.schema, touched)
    scopes: set[tuple] = set()
    if scope:
        before = stored.join(fresh.select(*keys), list(keys), "left_semi")
        scopes = {tuple(r) for r in batch.select(*scope).unionByName(before.select(*scope)).distinct().collect()}
        noted = json.loads(current_note(spark, table) or "{}")
        if noted.get("batch") == batch_id:
            scopes |= {tuple(s) for s in noted["scopes"]}
    if touched:
        merged = latest_rows(stored.unionByName(fresh), [*keys, PART], order_by)
        replace_parts(merged.select(*fresh.columns).checkpoint(), table, touched,
                      json.dumps({"batch": batch_id, "scopes": list(scopes)}))
    return list(scopes)


def start_upsert(spark: SparkSession, landing: str, schema: str, table: str, checkpoint: str,
                 keys: Sequence[str], order_by: str,
                 scope: Sequence[str] = (), after_merge: Callable[[list[tuple]], None] | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream files landing in ``landing`` into the current-rows table.

    ``after_merge`` receives the touched values of the ``scope`` columns after each merge.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(landing)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        touched = merge_latest(batch, table, keys, order_by, batch_id, scope)
        if after_merge is not None:
            after_merge(touched)

    return (stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_until_caught_up(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
