"""Find secrets in texts: known forms, and strings too random to be words."""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group that must be long enough, and its least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
NEVER = 9.0  # more than a window can have
# Character class of a candidate, and the entropy in bits that some window of it must reach.
CLASSES = (
    (r"^[0-9]+$", NEVER),
    (r"^(?=.*[0-9])(?=.*[a-fA-F])[0-9a-fA-F]+$", 2.9),
    (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    (r"^(?=.*[0-9])(?=.*[a-zA-Z])", 3.5),
    (r"^(?=[^a-z]*+[a-z][^A-Z]*+[A-Z][^a-z]*+[a-z][^A-Z]*+[A-Z])[A-Za-z]+$", 4.1),
)
# Harmless strings that look random: identifiers, and paths of plain words.
IDENTIFIER = r"(?i)^[/_-]*[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}[/_-]*$"
PATH = r"^(?=[/_-]*+[A-Za-z]++[/_-]++[A-Za-z])[A-Za-z/_-]++[0-9]{0,4}$"
# A part of a string, between separators, that marks itself as an example.
EXAMPLE = r"(?i)(?<![a-z0-9+])[a-z0-9+]*?(?:example|sample|placeholder|0123456789|abcdefgh|x{8})[a-z0-9+]*+"
REPLACEMENT = "[secret]"
_SPANS = "array<struct<start:int,place:int,end:int,kind:string,found:string>>"


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def _matches(text: Column, pattern: str, place: int, kind: str) -> Column:
    """All matches from left to right with their positions: what lies between them gives the distances."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("starts"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        # Of many matches, a growing string is copied much faster than a growing array.
        return F.struct((begin + F.length(x["found"])).alias("at"), F.concat(done["starts"], begin.cast("string"), F.lit(",")).alias("starts"))

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("found"))
        starts = F.aggregate(pairs, start, step, lambda done: F.slice(F.split(done["starts"], ","), 1, F.size(found)).cast("array<int>"))
        return F.zip_with(starts, found, lambda begin, match: F.struct(
            begin.alias("start"), F.lit(place).alias("place"), (begin + F.length(match)).alias("end"), F.lit(kind).alias("kind"), match.alias("found")))

    found = _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array()).cast(_SPANS)


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda found: F.length(F.regexp_extract(found, pattern, group)) >= least


def _of_found(test: Callable[[Column], Column]) -> Callable[[Column], Column]:
    return lambda span: test(span["found"])


def _blanked(text: Column) -> Column:
    """The text with blanks in place of all known secrets."""

    def blank(kind: tuple[str, str, int, int]) -> Callable[[Column], Column]:
        _, *form = kind

        def fill(t: Column) -> Column:
            found = F.transform(F.regexp_extract_all(t, F.lit(form[0]), F.lit(0)), lambda f: F.when(
                _long_enough(*form)(f), F.repeat(F.lit(" "), F.length(f))).otherwise(f))
            pieces = F.zip_with(F.split(t, form[0], -1), F.concat(found, F.array(F.lit(""))), lambda gap, f: F.concat(gap, f))
            return F.when(t.rlike(form[0]), F.array_join(pieces, "")).otherwise(t)

        return fill

    for kind in KINDS:
        text = _once(text, blank(kind))
    return text


def known_secrets(text: Column) -> Column:
    """The spans of all known forms, in order."""
    spans = []
    for place, (kind, pattern, group, least) in enumerate(KINDS):
        spans.append(F.filter(_matches(text, pattern, place, kind), _of_found(_long_enough(pattern, group, least))))
    return F.array_sort(F.concat(*spans))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row (0 for fewer).

    Goes through the text once. Each character enters the counts as the one ``window`` before it
    leaves them, and only these two change the sum of n log n. Several characters share the bits of one
    number for their counts, so that a step writes few numbers.
    """
    bits = (window + 1).bit_length()
    shared = 63 // bits
    weight = F.array(*(F.lit(n * log2(n) if n else 0.0) for n in range(window + 2)))
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), len(ALPHABET) // shared + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

    def place_of(character: Column) -> Column:
        place = F.instr(F.lit(ALPHABET), character)
        shift = (place % shared * bits).cast("int")
        return F.struct(F.floor(place / shared).cast("int").alias("number"), shift.alias("shift"), F.call_function("shiftleft", F.lit(1).cast("bigint"), shift).alias("unit"))

    def count(s: Column, place: Column) -> Column:
        return F.call_function("shiftright", s["counts"][place["number"]], place["shift"]).bitwiseAND(F.lit((1 << bits) - 1)).cast("int")

    def changed(number: Column, j: Column, x: Column) -> Column:
        more = F.when(x["enters"]["number"] == j, x["enters"]["unit"]).otherwise(0)
        return number + more - F.when(x["leaves"]["number"] == j, x["leaves"]["unit"]).otherwise(0)

    def step(s: Column, x: Column) -> Column:
        old = F.when(x["leaves"].isNotNull(), count(s, x["leaves"])).otherwise(0)
        new = count(s, x["enters"]) - F.coalesce(x["enters"] == x["leaves"], F.lit(False)).cast("int")
        total = s["total"] + weight[F.greatest(old - 1, F.lit(0))] - weight[old] + weight[new + 1] - weight[new]
        best = F.when(x["full"], F.greatest(s["best"], log2(window) - total / window)).otherwise(s["best"])
        return F.struct(F.transform(s["counts"], lambda number, j: changed(number, j, x)).alias("counts"), total.alias("total"), best.alias("best"))

    def through(places: Column) -> Column:
        moves = F.transform(places, lambda place, i: F.struct(
            place.alias("enters"), F.when(i >= window, F.get(places, i - window)).alias("leaves"), (i >= window - 1).alias("full")))
        return F.aggregate(moves, start, step, lambda s: s["best"])

    # As the element of an array, the places are worked out once.
    return F.transform(F.array(F.transform(F.split(text, ""), place_of)), through)[0]


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))


def _outside(span: Column, cuts: Column) -> Column:
    """What is left of a span outside ``cuts``, if long enough for a window."""
    start = F.struct(span["start"].alias("at"), F.array().cast(_SPANS).alias("spans"))
    behind = F.struct(span["end"].alias("start"), span["place"].alias("place"), span["end"].alias("end"), span["kind"].alias("kind"), F.lit("").alias("found"))

    def step(done: Column, cut: Column) -> Column:
        found = F.substring(span["found"], done["at"] - span["start"] + 1, cut["start"] - done["at"])
        left = F.struct(done["at"].alias("start"), span["place"].alias("place"), cut["start"].alias("end"), span["kind"].alias("kind"), found.alias("found"))
        spans = F.when(cut["start"] - done["at"] >= WINDOW, F.concat(done["spans"], F.array(left).cast(_SPANS))).otherwise(done["spans"])
        return F.struct(F.greatest(done["at"], cut["end"]).alias("at"), spans.alias("spans"))

    within = F.filter(cuts, lambda c: (c["start"] < span["end"]) & (c["end"] > span["start"]))
    return F.aggregate(F.concat(F.array_sort(within), F.array(behind).cast(_SPANS)), start, step, lambda done: done["spans"])


def random_strings(text: Column) -> Column:
    """Spans of candidate strings whose entropy is too high for their character class.

    Known secrets are no part of a candidate. Parts that mark themselves as examples are cut out of it, and
    what is left is tested. Of a path of plain words, each word that is long enough is tested by itself.
    """
    found = _once(_blanked(text), lambda t: _matches(t, CANDIDATE, len(KINDS), "random"))

    def limit(s: Column) -> Column:
        return F.coalesce(*(F.when(s["found"].rlike(pattern), least) for pattern, least in CLASSES), F.lit(NEVER))

    def inner(s: Column, pattern: str) -> Column:
        return _moved(_matches(s["found"], pattern, len(KINDS), "random"), s["start"])

    left = F.flatten(F.transform(found, lambda s: _outside(s, inner(s, EXAMPLE))))
    tested = F.flatten(F.transform(left, lambda s: F.when(s["found"].rlike(PATH), inner(s, f"[A-Za-z]{{{WINDOW},}}")).otherwise(F.array(s).cast(_SPANS))))
    open_ = F.filter(tested, lambda s: ~s["found"].rlike(IDENTIFIER) & (limit(s) < NEVER))
    # Most random strings show it at their beginning; only others are gone through to their end.
    return F.filter(open_, lambda s: (highest_entropy(F.substring(s["found"], 1, 10 * WINDOW)) >= limit(s)) | (highest_entropy(s["found"]) >= limit(s)))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the secrets of every text, whole.

    ``known`` are the spans of known forms and ``spans`` all spans, both in order; a span has its
    ``kind``, its ``start`` and its ``end`` (behind the last character) and the string ``found``.
    A null text is empty and has none. Repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.select(F.col(id_col), text.alias("text")).withColumn("known", known_secrets(F.col("text")))
    return known.select(id_col, "known", F.array_sort(F.concat("known", random_strings(F.col("text")))).alias("spans"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each known kind, a digest of the known spans, and all spans as text, for every document."""
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS]
    return find_secrets(docs, id_col, text_col).select(
        id_col, *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def hide_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with each secret replaced, all other text and columns as they are.

    Spans that overlap are replaced once. ``length_col``, if there is one, gets the new length.
    """
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def between(letters: Column, begin: Column, end: Column) -> Column:
        return F.array_join(F.slice(letters, begin + 1, F.greatest(end - begin, F.lit(0))), "")

    def without(spans: Column, letters: Column) -> Column:
        def step(done: Column, s: Column) -> Column:
            out = F.concat(done["out"], between(letters, done["at"], s["start"]), F.lit(REPLACEMENT))
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] < done["at"], done["out"]).otherwise(out).alias("out"))

        return F.aggregate(spans, start, step, lambda done: F.concat(done["out"], between(letters, done["at"], F.size(letters))))

    hidden = _once(F.array_sort(F.concat(known_secrets(text), random_strings(text))), lambda spans: F.when(
        F.size(spans) > 0, _once(F.split(text, ""), lambda letters: without(spans, letters))).otherwise(text))
    found = text.rlike("|".join(f"(?:{p})" for p in (*(k[1] for k in KINDS), CANDIDATE)))
    changed = docs.withColumn(text_col, F.when(found, hidden).otherwise(text))
    if length_col in docs.columns:
        changed = changed.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
    return changed
