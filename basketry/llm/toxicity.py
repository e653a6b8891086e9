"""Toxicity by compression distance: which of two trained zstandard dictionaries shortens a text's windows more.

One dictionary is trained on ordinary texts, the other on what toxic texts repeat and ordinary ones hardly
hold. Each window is compressed with the first alone and with both; the bytes saved are compared with
thresholds that are calibrated on labelled texts left out of the training.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.batches import text_blocks, texts_of, with_columns

SAMPLE_TEXTS = 2000
WINDOW_BYTES, STEP_BYTES = 64, 48
GRAM_BYTES = 6
LEAST_TEXTS, LEAST_RATIO = 0.03, 20
ORDINARY_BYTES, TOXIC_BYTES = 16384, 2048
ALARM_WEIGHT = 3  # clean texts are far more than toxic ones
CALIBRATION = 4
GAINS = (1, 2, 3, 4)
SHARES = (0.002, 0.005, 0.01, 0.02, 0.03, 0.05, 0.07, 0.1, 0.15, 0.2)
_MARKS = bytes(range(33, 48)) + b":;<=>?@[]^_{|}~"
_WORD_END = re.compile(rb"(?<=[^ ]{%d})[^ ]+" % GRAM_BYTES)
_OTHER_HALF = bytes(byte ^ 128 for byte in range(256))


def plain(text: str) -> bytes:
    """The text in lower case, without punctuation, its words between single blanks.

    What follows a word's sixth byte is written with other byte values, so that the beginning of one
    word never matches the middle of another.
    """
    words = b" " + b" ".join(text.lower().encode().translate(None, _MARKS).split()) + b" "
    return _WORD_END.sub(lambda end: end[0].translate(_OTHER_HALF), words)


def _grams(text: bytes) -> np.ndarray:
    """The text's strings of six bytes as numbers, by their start."""
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    count = max(0, len(data) - GRAM_BYTES + 1)
    return sum((data[i : i + count] << 8 * i for i in range(GRAM_BYTES)), np.zeros(count, np.int64))


def telling_parts(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """The words and beginnings of words left of each toxic text without what ordinary texts hold nearly as often."""
    found = [_grams(text) for text in toxic]
    grams, times = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    texts = np.zeros(len(grams), np.int64)
    for held in found:
        texts[np.searchsorted(grams, np.unique(held))] += 1
    common = texts >= max(2, LEAST_TEXTS * len(toxic))
    grams, times = grams[common], times[common]
    if not len(grams):
        return []
    usual = np.zeros(len(grams), np.int64)
    for text in ordinary:
        held = _grams(text)
        place = np.minimum(np.searchsorted(grams, held), len(grams) - 1)
        usual += np.bincount(place[grams[place] == held], minlength=len(grams))
    sizes = sum(map(len, toxic)) / max(1, sum(map(len, ordinary)))
    telling = grams[times > LEAST_RATIO * sizes * (usual + 0.5)]
    parts = []
    for text, held in zip(toxic, found):
        covered = np.zeros(len(text), bool)
        for start in np.flatnonzero(np.isin(held, telling)):
            covered[start : start + GRAM_BYTES] = True
        left = np.where(covered, np.frombuffer(text, np.uint8), 10).astype(np.uint8).tobytes()
        parts += sorted(set(re.findall(rb" [^ \n]{3,} ?", left)))
    return parts


def dictionary(samples: list[bytes], size: int, segment: int) -> bytes:
    """A dictionary that zstandard trains on the samples; of too few samples, their last bytes."""
    try:
        return zstandard.train_dictionary(size, samples, k=segment, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the thresholds for windows and texts."""

    toxic: bytes
    ordinary: bytes
    least_gain: int = 1
    least_share: float = 1.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    @cached_property
    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=6, target_length=32,
            strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False, write_checksum=False)
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=settings))
        return tuple(made)

    def gains(self, text: bytes) -> np.ndarray:
        """The bytes that the toxic dictionary saves in each window."""
        ordinary, toxic = self.compressors
        starts = range(0, max(1, len(text) - (WINDOW_BYTES - STEP_BYTES)), STEP_BYTES)
        windows = (text[start : start + WINDOW_BYTES] for start in starts)
        return np.array([len(ordinary.compress(window)) - len(toxic.compress(window)) for window in windows])

    def score(self, text: str) -> float:
        """0 to 1; one half where the share of toxic windows reaches the threshold."""
        if not self.toxic:
            return 0.0
        share = float((self.gains(plain(text)) >= self.least_gain).mean())
        return share / (share + self.least_share)


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train both dictionaries on three of four texts and set the thresholds that label the others best."""
    ours, theirs = [plain(t) for t in toxic], [plain(t) for t in ordinary]
    learned = [[t for i, t in enumerate(texts) if i % CALIBRATION] for texts in (ours, theirs)]
    parts = telling_parts(*learned)
    if not parts:
        return ToxicityModel(b"", b"")
    random.Random(0).shuffle(parts)  # so that no sample repeats one text's words
    samples = [b"".join(parts[i : i + 8]) for i in range(0, len(parts), 8)]
    chunks = [text[i : i + 2048] for text in learned[1] for i in range(0, len(text), 2048)]
    model = ToxicityModel(dictionary(samples, TOXIC_BYTES, 16), dictionary(chunks, ORDINARY_BYTES, 64) or b" " * 8)
    gains = [[model.gains(text) for text in texts[::CALIBRATION]] for texts in (ours, theirs)]
    options = []
    for least_gain in GAINS:
        hits, alarms = (np.array([(gain >= least_gain).mean() for gain in group]) for group in gains)
        for share in SHARES:
            wrong = (hits < share).mean() + (ALARM_WEIGHT * (alarms >= share).mean() if len(alarms) else 0.0)
            options.append((wrong, -share, least_gain))
    _, share, least_gain = min(options)
    return ToxicityModel(model.toxic, model.ordinary, least_gain, -share)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``sample_texts`` distinct labelled texts of each class, whole, chosen by their hash.

    Without toxic texts every score is 0.
    """
    # Only hashes are joined and sorted; the texts of the chosen ids come from a second look at the table.
    hashed = docs.where(F.col(text_col) != "").select(id_col, F.xxhash64(text_col).alias("place"))
    hashed = hashed.join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    places = hashed.groupBy("label", "place").agg(F.min(id_col).alias(id_col))
    chosen = [row for label in (1, 0) for row in places.where(F.col("label") == label).orderBy("place").limit(sample_texts).collect()]
    if not chosen:
        return train([], [])
    table = docs.sparkSession.createDataFrame(chosen, places.schema)
    found = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(table), id_col).where("text <> ''").collect()
    texts = {label: list(dict.fromkeys(row.text for row in sorted(found, key=lambda row: (row.place, row.text)) if row.label == label))
             for label in (1, 0)}
    return train(texts[1], texts[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` of every text, whole: 0 to 1, toxic from one half. Null and empty texts score 0."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, text_col):
            yield with_columns(block, [id_col], score=np.array([model.score(t) for t in texts_of(block, text_col)], float))

    source = docs.select(id_col, text_col)
    return source.mapInArrow(score, f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, score double")
