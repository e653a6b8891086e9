"""Find stretches of text that repeat themselves, and drop the repetitions.

A run is a stretch of words with a smallest period q (words q apart are equal) that no neighbouring
word extends. Periods are searched in octaves from L to 2L - 1. For each octave a document is cut into
overlapping tiles around a boundary every L words, and each tile is solved by itself: the least shift
at which the text behind the boundary repeats 2L words (by the Z-function) is the tile's period, and the
equal words on both sides of the boundary are its fragment of a run. A run with four periods or more
holds such a boundary at least every L words, so the fragments of one document and period, brought
together by a shuffle, overlap and join to whole runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks, texts_of, with_columns
from basketry.llm.storage import stored

LEAST_WORDS = 6
LEAST_PERIODS = 4
TILES_AT_ONCE = 4096
_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def least_period(words: list[int], least: int, most: int, reach: int) -> int | None:
    """The least shift from 1 at which ``words`` repeat ``reach`` words of their beginning.

    None unless it lies between ``least`` and ``most``. Z-values are worked out up to that shift only.
    """
    z, left, right = [0] * (most + 1), 0, 0
    for shift in range(1, most + 1):
        same = min(right - shift, z[shift - left]) if shift < right else 0
        if shift + same >= right:
            while same < reach and words[same] == words[shift + same]:
                same += 1
            left, right = shift, shift + same
        if same >= reach:
            return shift if shift >= least else None
        z[shift] = same
    return None


def matching(one: np.ndarray, other: np.ndarray) -> int:
    """How many first words of two stretches of equal length are equal."""
    differ = np.flatnonzero(one != other)
    return int(differ[0]) if len(differ) else len(one)


def distances(words: np.ndarray) -> np.ndarray:
    """How far ahead each word occurs next; beyond the text if it doesn't."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), 2 * len(words), np.int64)
    same = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    ahead[order[same]] = order[same + 1] - order[same]
    return ahead


def fragments(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``period``, ``start`` and ``end`` of the fragments of all runs: words in it equal those a period later.

    ``words`` are numbers that stand for words. Only tiles whose first 2L words all occur again within
    less than 2L words can repeat, and others are passed over. Fragments of neighbouring tiles are joined.
    """
    size = len(words)
    far, octave = distances(words), 1
    while LEAST_PERIODS * octave <= size:
        # The greatest distance in each stretch of L words from a boundary to the next.
        if octave > 1:
            far = np.maximum(far[: len(far) // 2 * 2 : 2], far[1::2])
        near = far < 2 * octave
        tiles = np.flatnonzero(near[:-1] & near[1:])
        for begin in range(0, len(tiles), TILES_AT_ONCE):
            joined: dict[int, tuple[int, int]] = {}
            for tile in (tiles[begin : begin + TILES_AT_ONCE] * octave).tolist():
                solved = solve_tile(words[max(0, tile - octave) : tile + 5 * octave], min(tile, octave), octave)
                if solved is None:
                    continue
                period, before, after = solved
                start, end = joined.get(period, (tile - before, 0))
                if end and tile - before > end:
                    yield period, start, end
                    start = tile - before
                joined[period] = start, tile + after
            yield from ((period, start, end) for period, (start, end) in joined.items())
        octave *= 2


def solve_tile(words: np.ndarray, boundary: int, octave: int) -> tuple[int, int, int] | None:
    """A tile's period in the octave and how far words equal those a period later before and behind the boundary."""
    behind = words[boundary:]
    most = min(2 * octave - 1, len(behind) - 2 * octave)
    period = least_period(behind.tolist(), octave, most, 2 * octave) if most >= octave else None
    if period is None:
        return None
    after = matching(behind[:-period], behind[period:])
    before = matching(words[:boundary][::-1], words[period : boundary + period][::-1])
    return period, before, after


def _digest(words: list[str]) -> str:
    return hashlib.sha256(" ".join(words).encode()).hexdigest()


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, the number of ``words``, a digest of them joined by blanks, and ``found`` fragments.

    ``text`` is only kept where there are fragments.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            kept, sizes, digests, found = [], [], [], []
            for text in texts_of(block, "text"):
                words = split_words(text)
                numbers: dict[str, int] = {}
                parts = list(fragments(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)))
                kept.append(text if parts else None)
                sizes.append(len(words))
                digests.append(_digest(words))
                found.append([{"period": period, "start": start, "end": end} for period, start, end in parts])
            kind = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
            yield with_columns(block, ["id"], text=pa.array(kept, pa.string()), words=np.array(sizes, np.int64),
                               digest=pa.array(digests, pa.string()), found=pa.array(found, kind))

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scan, f"id {kind}, text string, words bigint, digest string, found array<struct<period:bigint,start:bigint,end:bigint>>")


def split_words(text: str) -> list[str]:
    """The words between blanks, tabs and line breaks; other white space belongs to them."""
    return [word.decode() for word in text.encode().split()]


def _stitched(scanned: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the ``runs`` of each text, by start and period.

    Fragments of one text and period that touch are one run. A run with a multiple of its period as
    period covers the same words and is left out.
    """
    parts = scanned.select(*keys, F.explode("found").alias("part")).select(*keys, "part.*")
    along = Window.partitionBy(*keys, "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = parts.withColumn("run", F.sum("new").over(along)).groupBy(*keys, "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = runs.withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    runs = runs.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    runs = runs.groupBy(*keys, "start", "length").agg(F.min("period").alias("period"))
    return runs.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def _collapsed(rows: DataFrame) -> DataFrame:
    """Add a digest of the words that stay when every run is cut to its first period."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            digests = []
            for text, runs, digest in zip(block.column("text").to_pylist(), block.column("runs").to_pylist(), block.column("digest").to_pylist(), strict=True):
                digests.append(_digest(collapse_runs(split_words(text), runs)) if runs else digest)
            names = [name for name in block.schema.names if name not in ("text", "digest")]
            yield with_columns(block, names, collapsed=pa.array(digests, pa.string()))

    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema if field.name not in ("text", "digest"))
    return rows.mapInArrow(collapse, f"{kinds}, collapsed string")


def collapse_runs(words: list[str], runs: list[dict]) -> list[str]:
    """The words outside the repetitions of any run."""
    cover = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        cover[run["start"] + run["period"]] += 1
        cover[run["start"] + run["length"]] -= 1
    return [word for word, covered in zip(words, np.cumsum(cover[:-1]).tolist(), strict=True) if not covered]


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``words`` (their number), ``runs`` and ``collapsed`` of every text, whole.

    ``runs`` are all runs of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, with ``start``
    (from 0), ``length`` and ``period``, in order. ``collapsed`` is the SHA-256 of the words that are left,
    joined by blanks, when each run keeps its first period only. Null and empty texts have no words and no
    runs. Each row has its own result, also if rows repeat an id or are equal; other columns are ignored.
    """
    scanned = stored(_scan(docs, id_col, text_col), "runs")
    keys = ["id", "digest"]
    some = F.size("found") > 0
    none = F.array().cast(_RUNS)
    # Equal words have equal runs, so rows that share id and digest also share what is found for them.
    runs = _stitched(scanned.where(some), keys).select(F.col("id").alias("run_id"), F.col("digest").alias("run_digest"), "runs")
    repeating = scanned.where(some)
    repeating = repeating.join(runs, repeating["id"].eqNullSafe(runs["run_id"]) & (repeating["digest"] == runs["run_digest"]), "left")
    repeating = _collapsed(repeating.select("id", "words", "text", "digest", F.coalesce("runs", none).alias("runs")))
    others = scanned.where(~some).select("id", "words", none.alias("runs"), F.col("digest").alias("collapsed"))
    return repeating.select(others.columns).union(others).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each text its number of runs, the one with most periods, and digests of all runs and of the text without them.

    Of runs with equally many periods, counted exactly, the first counts, then the one with the least
    period. Without runs its four columns are null.
    """
    runs = F.col("runs")

    def more(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = find_runs(docs, id_col, text_col)
    found = found.withColumn("best", F.aggregate(runs, F.lit(None).cast(_RUNS[6:-1]), more))
    lines = F.array_join(F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        id_col, F.size(runs).cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.col("collapsed").alias("collapsed_sha256"))
