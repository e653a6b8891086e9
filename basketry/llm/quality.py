"""Quality rules: counted signals of a text and the bands its compression ratio must lie in."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from basketry.llm.batches import text_blocks, texts_of

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MAX_CHUNKS_OUTSIDE = 0.25
# Compressed size over size that ordinary prose stays within, by length: (bytes up to, lowest, highest).
# Short texts compress less, because the frame and its tables weigh more.
BANDS = (
    (64, 0.60, 2.00),
    (128, 0.45, 1.30),
    (256, 0.36, 1.05),
    (1024, 0.33, 0.86),
    (4096, 0.28, 0.72),
    (16384, 0.24, 0.68),
    (float("inf"), 0.20, 0.66),
)
# The same for chunks: (bytes, lowest, highest). A text is cut into the longest chunks that it holds four of.
CHUNK_BANDS = ((4096, 0.24, 0.70), (2048, 0.28, 0.72), (1024, 0.32, 0.75), (512, 0.34, 0.80), (256, 0.36, 0.88))
LEAST_CHUNKS = 4
_SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + size - max(start, end)
            end = start + size
    return covered


def repeated_lines(text: bytes) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def ratio_in_band(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """The whole text's compression ratio, and whether it and its chunks lie in their bands."""
    if not text:
        return 0.0, False
    ratio = len(compressor.compress(text)) / len(text)
    low, high = next((low, high) for most, low, high in BANDS if len(text) <= most)
    if not low <= ratio <= high:
        return ratio, False
    size, low, high = next((band for band in CHUNK_BANDS if LEAST_CHUNKS * band[0] <= len(text)), CHUNK_BANDS[-1])
    # The last chunk ends with the text, so it may overlap the one before. A text below the least size is its own chunk.
    starts = [*range(0, len(text) - size, size), len(text) - size] if len(text) >= size else []
    parts = (len(compressor.compress(text[start : start + size])) / size for start in starts)
    return ratio, sum(not low <= part <= high for part in parts) <= MAX_CHUNKS_OUTSIDE * len(starts)


def signals(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """All signals of one text in the order of ``SIGNALS``."""
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    # Every UTF-8 byte but those of the form 10xxxxxx begins a character.
    spaces = len(raw) - sum(map(len, words))
    symbols = sum(map(raw.count, (bytes([c]) for c in _SYMBOLS)))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    ratio, in_band = ratio_in_band(raw, compressor)
    return len(words), len(text) - spaces, symbols, repeated_lines(raw), repeated, failed, ratio, not failed and in_band


SIGNALS = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "base_failed": "boolean", "ratio": "double", "kept": "boolean",
}
_ARROW = {"bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the signals of every text, whole; ``kept`` tells whether it passes all rules.

    A text passes if it has ten words, at most a fifth of them in repeated passages, and compresses
    neither much better nor much worse than prose of its length, as a whole and in chunks. Null and
    empty texts have no words and fail. Repeated rows are scored each; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        for block in text_blocks(batches, text_col):
            rows = [signals(text, compressor) for text in texts_of(block, text_col)]
            columns = [pa.array(c, _ARROW[t]) for c, t in zip(zip(*rows, strict=True), SIGNALS.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([block.column(id_col), *columns], [id_col, *SIGNALS])

    source = docs.select(id_col, text_col)
    kind = source.schema[id_col].dataType.simpleString()
    return source.mapInArrow(score, ", ".join([f"`{id_col}` {kind}", *(f"{n} {t}" for n, t in SIGNALS.items())]))


def keep_quality(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text passes all rules."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        for block in text_blocks(batches, text_col):
            yield block.filter(pa.array([signals(t, compressor)[-1] for t in texts_of(block, text_col)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
