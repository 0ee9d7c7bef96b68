"""foreachBatch jobs over a stream of raw visit records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sojourn.operators.broods import brood_table
from sojourn.operators.cohort import prepare_cohort
from sojourn.operators.intervals import stage_intervals
from sojourn.operators.merge import merge_new_records
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from sojourn.sources.store import TableStore
from sojourn.sources.visits import LOG_COLUMNS, ROW_ID, read_visit_log, typed_visits
from sojourn.spec import DEFAULT_SPEC, ENTITY, StudySpec

LOG = "log"
RAW_COLUMNS = RAW_VISIT_SCHEMA.fieldNames()
BUCKET = "bucket"
DEFAULT_BUCKETS = 64
ADAPTIVE = "spark.sql.adaptive.enabled"


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool, cache: bool = False) -> StreamingQuery:
    """Run ``process`` on each micro-batch.

    With ``cache``, for jobs that use a batch several times, it is cached while
    it is processed, so that the source is not read again for each use. A lost
    cached block is recomputed from the source, which replays the same batch.

    Spark turns adaptive execution off in a stream's session. The work on a
    batch is that of ordinary queries, so it gets the caller's setting back;
    without it, small batches run in as many tasks as the largest ones.
    """
    adaptive = stream.sparkSession.conf.get(ADAPTIVE)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set(ADAPTIVE, adaptive)
        if not cache:
            process(batch, batch_id)
            return
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.select(*RAW_COLUMNS).writeStream.foreachBatch(run)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def entity_bucket(column: str, buckets: int) -> F.Column:
    """Bucket of an entity code in the log."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _log_of_nests(store: TableStore, batch: DataFrame, batch_id: int,
                  buckets: int) -> tuple[DataFrame, DataFrame]:
    """Append the batch to the raw log; return all log rows of its nests, and the nests that had rows before.

    The log keeps only the columns that the tables are built from, in buckets,
    so a small batch looks for its nests in few of them. Earlier rows of these
    nests are looked up once and kept, since a table reads its log several times.
    """
    spark = batch.sparkSession
    rows = batch.select("visit_seq", *LOG_COLUMNS).withColumn(BUCKET, entity_bucket("nest_id", buckets))
    _, touched = store.append_buckets(rows, LOG, BUCKET, batch=batch_id)
    before = store.part_paths(LOG, before_batch=batch_id, buckets=touched)
    through = store.part_paths(LOG, before_batch=batch_id + 1, buckets=touched)
    arrived = read_visit_log(spark, sorted({*through} - {*before}))
    # Joined with all arrived rows, not with distinct nests: Spark can split such a join where one nest is large.
    earlier = store.keep(read_visit_log(spark, before).select("visit_seq", *LOG_COLUMNS, ROW_ID)
                         .join(arrived.select("nest_id"), "nest_id", "left_semi"), "earlier")
    return (arrived.unionByName(earlier, allowMissingColumns=True),
            earlier.select(F.col("nest_id").alias(ENTITY)).distinct())


def _previous(store: TableStore, table: str, schema, batch_id: int) -> DataFrame:
    """The version of an unbucketed table that batch ``batch_id`` starts from."""
    if store.current(table, before_batch=batch_id) is None:
        return store.spark.createDataFrame([], schema)
    return store.read(table, schema, before_batch=batch_id)


def maintain_intervals(stream: DataFrame, treatments: DataFrame, climate: DataFrame,
                       store: TableStore, checkpoint: str, stage: str,
                       spec: StudySpec = DEFAULT_SPEC, available_now: bool = True,
                       table: str | None = None, buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep one stage's interval table current in ``store`` as records stream in.

    Each batch builds the nests it has records of; read the table with ``store.read_keys``.
    """
    table = table or f"{stage}_intervals"

    def process(batch: DataFrame, batch_id: int) -> None:
        log, known = _log_of_nests(store, batch, batch_id, buckets)
        cohort = prepare_cohort(typed_visits(log), treatments, spec)
        store.replace_keys(stage_intervals(cohort, treatments, climate, stage, spec), table, known, batch_id)

    return _start(stream, process, checkpoint, available_now)


def maintain_broods(stream: DataFrame, treatments: DataFrame, store: TableStore, checkpoint: str,
                    spec: StudySpec = DEFAULT_SPEC, available_now: bool = True,
                    table: str = "broods", buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Keep the brood table current; broods enter or leave as their status and exposure change.

    Each batch builds the broods of the nests it has records of; read the table with ``store.read_keys``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        log, known = _log_of_nests(store, batch, batch_id, buckets)
        cohort = prepare_cohort(typed_visits(log), treatments, spec)
        store.replace_keys(brood_table(cohort, treatments, spec), table, known, batch_id)

    return _start(stream, process, checkpoint, available_now)


def pass_first_copies(stream: DataFrame, store: TableStore, checkpoint: str,
                      available_now: bool = True, table: str = "visits_once",
                      buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Append each record to ``table`` once, however many copies arrive and however far apart.

    The output is stored by a hash bucket of the record id, so each batch reads
    only the buckets of its own records to find those already passed on.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_new_records(store, table, batch, RAW_VISIT_SCHEMA, batch=batch_id, buckets=buckets)

    return _start(stream, process, checkpoint, available_now, cache=True)


COUNT_SCHEMA = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("visits", T.LongType()),
    T.StructField("records", T.LongType()),
])


def maintain_site_year_counts(stream: DataFrame, treatments: DataFrame, store: TableStore,
                              checkpoint: str, spec: StudySpec = DEFAULT_SPEC,
                              available_now: bool = True, table: str = "site_year_counts",
                              records_table: str = "records",
                              buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    """Running cohort visit rows and distinct records per site and visit year.

    A late record adds to the counts of its visit year whenever it arrives; a
    copy of a record already seen adds a visit but no record.
    """

    def cohort_counts(rows: DataFrame, name: str) -> DataFrame:
        cohort = prepare_cohort(typed_visits(rows), treatments, spec)
        return cohort.groupBy("site", "year").agg(F.count("*").alias(name))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = merge_new_records(store, records_table, batch, RAW_VISIT_SCHEMA, batch=batch_id,
                                  buckets=buckets)
        delta = (cohort_counts(batch, "dv")
                 .join(cohort_counts(fresh, "dr"), ["site", "year"], "full_outer"))
        before = _previous(store, table, COUNT_SCHEMA, batch_id)
        merged = before.join(delta, ["site", "year"], "full_outer").select(
            "site", "year",
            (F.coalesce("visits", F.lit(0)) + F.coalesce("dv", F.lit(0))).cast("bigint").alias("visits"),
            (F.coalesce("records", F.lit(0)) + F.coalesce("dr", F.lit(0))).cast("bigint").alias("records"))
        store.write(merged, table, batch=batch_id)

    return _start(stream, process, checkpoint, available_now, cache=True)
