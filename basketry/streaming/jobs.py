"""Structured Streaming jobs over arriving sales lines, landed files and notifications.

What a job must remember between micro-batches lies in Spark's state store, so that a batch costs in
proportion to what it holds. Only ``dedupe_lines`` has no state: its sink holds every key that was emitted.

* **Native state**: distinct (item, order) pairs and counts (``item_order_counts``).
* **Custom keyed state** (``FirstLanding``): one mark for each path whose first landing was taken.

Sinks are exactly-once: Spark's file sink, or ``foreachBatch`` with a ``batch_id=N`` folder for each
micro-batch in overwrite mode, so that a batch re-run after a failure replaces its own output.

Every job takes a streaming DataFrame, a sink folder and a checkpoint folder (both below the shared
work folder on a cluster) and returns the started query; ``trigger_available_now`` runs until the
input present at start is processed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from basketry.operators.clean import fill_defaults
from basketry.schemas import LINE_KEY, RAW_SCHEMA
from basketry.sources.landing import audit_files, parse_notifications
from basketry.sources.text_csv import split_files, typed_cells

BATCH_COLUMN = "batch_id"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{sink}/{BATCH_COLUMN}={batch_id}")


def _begin(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def dedupe_lines(lines: DataFrame, sink: str, checkpoint: str, keys: Sequence[str] = LINE_KEY,
                 available_now: bool = True, order: Sequence[str] = ("ingested_at",)) -> StreamingQuery:
    """Emit each key of a line stream once: its row with the smallest ``order`` in the first batch that has it.

    The sink itself tells which keys were emitted: a batch appends its keys that no earlier batch's folder
    holds. So no rows have to be kept in memory, and a batch that is re-run after a failure compares with the same
    folders as before. A batch reads the key columns of all earlier output.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        row = F.struct(*batch.columns)
        fresh = batch.groupBy(*keys).agg(F.min_by(row, F.struct(*order)).alias("_row")).select("_row.*")
        if batch_id:
            earlier = batch.sparkSession.read.parquet(sink).where(F.col(BATCH_COLUMN) < batch_id)
            seen = earlier.select(*(F.col(key).alias(f"_seen_{i}") for i, key in enumerate(keys)))
            same = [F.col(key).eqNullSafe(F.col(f"_seen_{i}")) for i, key in enumerate(keys)]
            fresh = fresh.join(seen, reduce(Column.__and__, same), "left_anti")
        write_batch(fresh, sink, batch_id)

    return _begin(lines.writeStream.foreachBatch(handle), checkpoint, available_now)


def item_order_counts(lines: DataFrame, sink: str, checkpoint: str, item: str = "Sub_Category",
                      key: str = "Order_ID", available_now: bool = True) -> StreamingQuery:
    """Running count of distinct orders per item, in Spark's state store; the sink holds the counts.

    State: the distinct (item, order) pairs seen (a null order counts as one value) and one count
    per item. Each batch's updated counts are merged into the counts table by the micro-batch.
    """
    valid = lines.where(F.col(item).isNotNull() & (F.col(item) != F.lit("")))
    pairs = valid.select(F.col(item).alias("item"), F.col(key).alias("_order")).dropDuplicates(["item", "_order"])
    counts = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("orders"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("item", F.col("orders").cast("bigint")), sink, batch_id)

    return _begin(counts.writeStream.outputMode("update").foreachBatch(handle), checkpoint, available_now)


def latest_counts(spark, sink: str) -> DataFrame:
    """The final per-item counts from an ``item_order_counts`` sink: each item's latest update."""
    updates = spark.read.parquet(sink)
    best = updates.groupBy("item").agg(F.max_by("orders", BATCH_COLUMN).alias("orders"))
    return best.select("item", F.col("orders").cast("bigint"))


def audit_arrivals(files: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the UTF-8 audit of every arriving file (stateless; exactly once via the checkpoint)."""
    return _begin(audit_files(files).writeStream.format("parquet").option("path", sink), checkpoint, available_now)


def parse_arrivals(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append one parsed row per record of every arriving notification (stateless)."""
    return _begin(parse_notifications(events).writeStream.format("parquet").option("path", sink), checkpoint, available_now)


class FirstLanding(StatefulProcessor):
    """Lets the first landing of each path through, and none after it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._taken = handle.getValueState("taken", "taken boolean")

    def handleInputRows(self, key: tuple[str], rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        if not self._taken.exists():
            self._taken.update((True,))
            yield min(rows, key=lambda row: (row.arrived_at, row.content or b""))

    def close(self) -> None:
        pass


def first_landings(files: DataFrame) -> DataFrame:
    """A stream's files without later landings of a path, across all batches and restarts.

    Of several landings in one batch the earliest counts, and of several at that time the one with the
    least content. The state is one mark for each path; it needs the RocksDB state store, which is set here.
    """
    files.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return files.groupBy("path").transformWithState(FirstLanding(), files.schema, "Append", "None")


def ingest_files(files: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the typed rows of newly landed CSV files to ``sink``; every path once, at its first landing.

    Rows come with ``source_path``, ``arrived_at`` and ``record_number``.
    """
    rows = split_files(first_landings(files)).select(*typed_cells(F.col("cells")), "source_path", "arrived_at", "record_number")
    return _begin(rows.writeStream.format("parquet").option("path", sink), checkpoint, available_now)


def files_to_bronze(files: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Carry newly landed files into Bronze (``{root}/bronze``): parse, keep each key's first record.

    The rows go through the raw table ``{root}/raw``, which a second stream reads. A key loaded by an
    earlier batch is never replaced; within a batch the record of the earliest arrival (then the
    earliest record of that file) wins. Returns the second stream; with ``available_now`` the first
    has ended by then.
    """
    spark = files.sparkSession
    ingesting = ingest_files(files, f"{root}/raw", f"{checkpoint}/raw", available_now)
    if available_now:
        ingesting.awaitTermination()
    kinds = {field.name: field.dataType.simpleString() for field in RAW_SCHEMA} | {"source_path": "string", "arrived_at": "timestamp", "record_number": "int"}
    raw = spark.readStream.schema(", ".join(f"`{name}` {kind}" for name, kind in kinds.items())).parquet(f"{root}/raw")
    order = ("arrived_at", "source_path", "record_number")
    return dedupe_lines(fill_defaults(raw), f"{root}/bronze", f"{checkpoint}/bronze", LINE_KEY, available_now, order)


def read_sink(spark, sink: str) -> DataFrame:
    """All rows of a micro-batch sink, without the batch column."""
    return spark.read.parquet(sink).drop(BATCH_COLUMN)
