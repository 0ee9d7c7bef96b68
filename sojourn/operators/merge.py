"""Keyed merges: insert only records not seen before, so repeats never double a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.sources.store import TableStore

KEY_BUCKET = "key_bucket"


def merge_new_records(store: TableStore, table: str, incoming: DataFrame, schema,
                      key: str = "visit_seq", batch: int | None = None,
                      buckets: int | None = None) -> DataFrame:
    """Append the records of ``incoming`` whose ``key`` the table does not hold yet.

    Copies inside ``incoming`` collapse to one (copies of a record are
    identical); the deduplication is an aggregation, so a record copied many
    times is combined map-side. With ``batch``, only parts of earlier batches
    count as seen, so replaying a batch reproduces exactly the same part.
    With ``buckets``, the table is stored by a hash bucket of the key and only
    the buckets of the incoming keys are read to find the records already seen.
    Returns the rows that were new.
    """
    records = incoming.select(*schema.fieldNames()).dropDuplicates([key])
    if buckets is None:
        seen = store.read_parts(table, schema, before_batch=batch).select(key)
        fresh = records.join(seen, key, "left_anti")
        return _written(store, store.append(fresh, table, batch=batch), schema)
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    touched = sorted(r[0] for r in records.select(bucket).distinct().collect())
    seen = store.read_parts(table, schema, before_batch=batch, buckets=touched).select(key)
    fresh = records.join(seen, key, "left_anti")
    return _written(store, store.append(fresh.withColumn(KEY_BUCKET, bucket), table, batch=batch,
                                        bucket_col=KEY_BUCKET), schema)


def _written(store: TableStore, path: str, schema) -> DataFrame:
    """The rows of a part as they were written, so that using them does not repeat the merge."""
    return store.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
