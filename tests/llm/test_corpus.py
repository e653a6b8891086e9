"""Corpus operators against plain versions of what they compute, on small rows built here."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct
import time
import zlib
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from basketry.llm import (
    bpe, components, fingerprints, license_scan, mixing, packing, quality, ranks, secret_scan, sharding, simhash, token_counts, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RANDOM = random.Random(5)
SYLLABLES = "an be co dir el fo gra hin ion jo ka lu mer no or pi qua re st tu ver wo".split()


def prose(words: int) -> str:
    """Invented words with the make-up of prose."""
    made = ("".join(RANDOM.choices(SYLLABLES, k=RANDOM.randint(1, 4))) for _ in range(words))
    return re.sub(r"(\w+ ){9}", lambda m: m[0].strip().capitalize() + ". ", " ".join(made) + " ").strip()


LONG = prose(3000)
# Made up for the test: keys and passwords that no system uses.
KEY = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"
TEXTS = [
    None, "", " \n\t", "one", "Two words", LONG, LONG, LONG + " end", prose(40), prose(40), "a" * 3000, " " * 3000, "é ß 字 x" * 9,
    "same line\nsame line\n\nsame line", "it's <|endoftext|> 12,345 don't", f'token = "{KEY}" AKIA{"Q7" * 8} passwd:abc password=Abcdefg1',
    "secret:token: abcdefghij", f"key xK3v9QzR7tLw2BnY8mHc {KEY} 123e4567-e89b-12d3-a456-426614174000", "x y z " * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ("a", "b", None, "")[i % 4], "other") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_tokens string").repartition(3).cache()


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.vocabulary_path()


def library_ids(vocabulary, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch(list(texts), add_special_tokens=False)]


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_token_counts_equal_the_library(docs, vocabulary):
    found = by_id(token_counts.count_tokens(docs, vocabulary))
    ids = library_ids(vocabulary, [t or "" for t in TEXTS])
    assert [found[i].n_tokens for i in range(len(TEXTS))] == [len(x) for x in ids]
    assert [found[i].n_bytes for i in range(len(TEXTS))] == [len((t or "").encode()) for t in TEXTS]


def test_words_split_alike_in_stretches():
    text = " it's  a\n\n\nlong  test we're they've she'll " * 20 + " " * 90 + "b" * 90
    for size in range(5, 40):
        assert [w for part in token_counts.split_words(text, size) for w in part] == [w for part in token_counts.split_words(text) for w in part]


def test_quality_signals_equal_plain_counts(docs):
    found = by_id(quality.score_quality(docs))
    for i, text in enumerate(t or "" for t in TEXTS):
        words = WORD.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i])[1:6] == want
    assert found[5].kept and found[8].kept and not found[18].kept and not found[0].kept
    assert quality.keep_quality(docs).columns == docs.columns


def test_compression_bands_reject_repeats_and_noise():
    import zstandard

    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    noise = RANDOM.randbytes(6000)
    assert quality.ratio_in_band(LONG.encode(), compressor)[1]
    assert not quality.ratio_in_band(noise, compressor)[1]
    assert not quality.ratio_in_band(b"again and again " * 400, compressor)[1]


@pytest.mark.parametrize("size", [600, 3900, 8100, 18000])
def test_chunks_reach_the_end_of_every_text(size):
    import base64

    import zstandard

    compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
    half = LONG.encode()[: size // 2]
    # Made up for the test: random bytes stand for junk.
    junk = base64.b64encode(RANDOM.randbytes(size))[: size // 2]
    assert quality.ratio_in_band(LONG.encode()[:size], compressor)[1]
    assert not quality.ratio_in_band(half + junk, compressor)[1] and not quality.ratio_in_band(junk + half, compressor)[1]


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_near_duplicates_link_all_fingerprints_within_the_distance(spark, distance):
    hub = RANDOM.getrandbits(62)
    values = {0, *(RANDOM.getrandbits(62) for _ in range(50)), *(hub ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)),
              *(hub ^ (1 << 40) ^ (1 << a) for a in range(0, 30, 3)), *(hub ^ (7 << 50) ^ (1 << a) for a in range(9))}
    nodes = sorted(values)
    parent = list(range(len(nodes)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(nodes):
        for j in range(i):
            if (x ^ nodes[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    frame = spark.createDataFrame(list(enumerate(nodes)), "node bigint, fingerprint bigint")
    found = {r.node: r.component for r in components.components(simhash.links(frame, distance)).collect()}
    assert {i: found.get(i, i) for i in range(len(nodes))} == {i: find(i) for i in range(len(nodes))}


def test_near_duplicates_on_odd_rows(docs):
    found = by_id(simhash.near_duplicates(docs))
    assert found[0].component_id == found[2].component_id == 0 and found[0].fingerprint == 0
    assert found[5].component_id == found[6].component_id == found[7].component_id == 5
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == {i for i, r in found.items() if r.component_id == i}


def test_thresholds_miss_no_pair():
    chosen = simhash.allocate([[0, 5, 50, 500], [0, 1, 2, 300], [0, 90, 900, 9000], [0, 9, 90, 900]], 2)
    assert sum(chosen) == 2 - 4 + 1 and chosen[2] == -1


def test_packing_is_gapless_and_keeps_all_tokens(docs, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, 64).collect()
    ids = [x + [packing.END_ID] for x in library_ids(vocabulary, [t or "" for t in TEXTS])]
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == by_doc.get(r.doc_id, 0)
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.doc_id][r.start : r.start + r.length]))
        by_doc[r.doc_id] = r.start + r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert by_doc == {i: len(x) for i, x in enumerate(ids)} and max(by_sequence.values()) <= 64
    assert len(by_sequence) <= sum(map(len, ids)) / 64 * 1.1 + 1


def test_long_texts_have_the_librarys_ids(vocabulary, monkeypatch):
    texts = ["x" + " " * 5_000_000 + "y", "\n" * 1_100_000, *(t or "" for t in TEXTS), "it's <|endoftext|>  \t we're\n\n x" * 9]
    assert [list(packing.token_ids(t, vocabulary)) for t in texts] == library_ids(vocabulary, texts)
    monkeypatch.setattr(packing, "ENCODED_CHARS", 10)
    assert [list(packing.token_ids(t, vocabulary)) for t in texts[2:]] == library_ids(vocabulary, texts[2:])


@pytest.mark.parametrize("share", [0.03, 0.1, 0.5, 0.97])
def test_mix_takes_its_share_of_every_range_of_lengths(share):
    made = random.Random(2)
    sizes = sorted([int(made.lognormvariate(5, 1)) + 1 for _ in range(20_000)] + [made.randint(2000, 90_000) for _ in range(100)])
    counts = Counter(sizes)
    budget = int(share * sum(sizes))
    taken = mixing.fit(list(counts), list(counts.values()), budget, 3)
    assert abs(sum(map(int.__mul__, counts, taken)) - budget) <= 1 and all(0 <= t <= n for t, n in zip(taken, counts.values()))
    chosen = sorted(size for size, n in zip(counts, taken) for _ in range(n))
    for start in range(0, len(sizes) - 400, 400):
        low, high = sizes[start], sizes[start + 400]
        there, ours = (sum(low <= size < high for size in x) for x in (sizes, chosen))
        assert ours == pytest.approx(share * there, abs=12)


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join("w" * (1 + i * 7 % 40)), "abc"[min(2, i % 9)]) for i in range(600)] + [(600, None, None), (601, "", "a")]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), seed=3)
    sums = found.groupBy("target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 1 and r.most <= 3 for r in sums) and found.count() == 602


def test_mixed_documents_take_rows_of_one_id_alike(spark):
    rows = [(i // 2 if i < 8 else i, prose(3 + i), "ab"[i % 2], i) for i in range(60)] + [(None, "no id", "a", 60), (None, "nor here", "b", 61)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int")
    found = mixing.mixed_documents(docs)
    assert found.columns == docs.columns
    times = Counter(r.copies for r in found.collect())
    assert all(times[i] == times[i + 1] for i in (0, 2, 4, 6, 60)) and max(times.values()) <= 3


def test_exact_subset_sum():
    for _ in range(50):
        lengths = RANDOM.sample(range(2, 40), 4)
        counts = [RANDOM.randint(1, 3) for _ in lengths]
        sums = {0}
        for length, count in zip(lengths, counts, strict=True):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        budget = RANDOM.randint(1, sum(a * b for a, b in zip(lengths, counts, strict=True)))
        taken = mixing.best_subset(lengths, counts, budget)
        assert all(t <= c for t, c in zip(taken, counts, strict=True))
        assert sum(t * x for t, x in zip(taken, lengths, strict=True)) == max(s for s in sums if s <= budget)


def test_shards_balance_and_keep_copies_together(spark):
    rows = [(i, prose(5 + i % 50) if i % 20 else "copied text") for i in range(800)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    sizes = [sum(r["size"] for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes) / 8
    assert len({r.shard for r in found if r.doc_id % 20 == 0}) == 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found))) for s in range(8))


def test_fingerprints_estimate_generalised_jaccard(docs):
    found = by_id(fingerprints.fingerprint_edits(docs))
    texts, order = [t or "" for t in TEXTS], list(range(len(TEXTS)))[::-1]
    for place, i in enumerate(order):
        half, after = len(texts[i]) // 2, texts[order[(place + 1) % len(order)]]
        edited = texts[i][: len(texts[i]) - half] + after[:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and found[i].n_chars == len(texts[i])
        bags = [Counter(zip(w, [*w[1:], ""], strict=False)) for w in (WORD.findall(t.lower()) for t in (texts[i], edited))]
        both = sum((bags[0] | bags[1]).values())
        if both > 500:
            assert abs(found[i].near_edited - sum((bags[0] & bags[1]).values()) / both) < 0.2
    assert found[5].fingerprint == found[6].fingerprint and found[6].near_next == 1 and found[9].near_next < 0.1


def test_samples_agree_as_often_as_bags_are_alike(spark):
    """Over many draws the share of equal samples comes close to the generalised Jaccard similarity."""
    made, rows, expected = random.Random(4), [], {}
    for most in (1, 3, 40, 3000):
        words = [f"w{i}" for i in range(60)]
        texts = [[w for w in words for _ in range(made.randint(0, most))] for _ in range(2)]
        bags = [Counter(pairwise([*t, ""])) for t in texts]
        expected[most] = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
        rows.append((most, *(" ".join(t) for t in texts)))
    found = fingerprints.signatures(spark.createDataFrame(rows, "id int, a string, b string"), ["id"], {"a": "a", "b": "b"}, 1500)
    alike = {r.id: r.alike for r in found.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("alike")).collect()}
    assert alike == pytest.approx(expected, abs=0.05)


def test_fingerprints_are_made_by_spark_functions_alone(docs, capsys):
    fingerprints.fingerprint_edits(docs).explain()
    assert "Python" not in (plan := capsys.readouterr().out) and "InArrow" not in plan and "HashAggregate" in plan


def test_fingerprints_weigh_frequent_pairs(spark):
    often = " ".join(["one two three four five"] * 1000)
    row = spark.createDataFrame([(1, f"{often} {prose(50)}", f"{often} {prose(50)}", "")], "id int, a string, b string, none string")
    found = fingerprints.signatures(row, ["id"], {name: name for name in ("a", "b", "none")})
    near = found.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("none"))).first()
    assert near[0] > 0.9 and near[1] == 0


def test_known_secrets_equal_plain_patterns(docs):
    patterns = (("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32))
    found = by_id(secret_scan.secret_report(docs))
    for i, text in enumerate(t or "" for t in TEXTS):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p, g, n) in enumerate(patterns) for m in re.finditer(p, text) if len(m[g]) >= n)
        written = ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
        assert found[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(found[i].spans.split(","))
    assert "random:4:24" in found[17].spans and found[17].spans.count("random") == 1
    hidden = by_id(secret_scan.hide_secrets(docs))
    assert KEY not in hidden[15].text + hidden[17].text and hidden[5].text == LONG


def test_long_strings_take_linear_time(spark):
    """Strings as they occur in texts with embedded images and generated paths, and many secrets in one text; all made up."""
    random = RANDOM.randbytes(750_000)
    image, path = base64.b64encode(random).decode(), "ab/" * 100_000
    keys = " ".join(random[i : i + 20].hex() for i in range(0, 200_000, 20))
    rows = spark.createDataFrame([(1, f"see {image} ."), (2, path), (3, keys), (4, "a" * 300_000), (5, "aB" * 9 + "a" * 300_000)], "doc_id int, text string")
    started = time.monotonic()
    found, hidden = by_id(secret_scan.secret_report(rows)), by_id(secret_scan.hide_secrets(rows))
    assert found[1].spans == f"random:4:{4 + len(image)}" and hidden[1].text == "see [secret] ."
    assert found[2].spans == "" and hidden[2].text == path
    assert found[3].n_hex == 10_000 and hidden[3].text == " ".join(["[secret]"] * 10_000)
    assert time.monotonic() - started < 60


def test_secrets_beside_harmless_parts(spark):
    # Made up for the test: keys that no system uses.
    token, letters, access = "xK3v9QzR7tLw2BnY8mHcPq5d", "QwErTyUiOpAsDfGhJkLzXcVb", "AKIA" + "Q7" * 8
    texts = [f"/examples/{token}", f"{access}/{token}", f"{token}-{access}", f"/docs/{letters}", "/examples/of/plain/words/only",
             "/sample/123e4567-e89b-12d3-a456-426614174000"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    hidden = by_id(secret_scan.hide_secrets(rows))
    assert not any(key in hidden[i].text for i in range(4) for key in (token, letters, access))
    assert [hidden[i].text for i in (4, 5)] == texts[4:]


def test_window_entropy_equals_plain_entropy(spark):
    from math import log2

    text = "aab1Zz9_-/aabbccddee0123456789QQ"
    windows = [Counter(text[i : i + 20]) for i in range(len(text) - 19)]
    want = max(-sum(n / 20 * log2(n / 20) for n in w.values()) for w in windows)
    got = spark.createDataFrame([(text,)], "t string").select(secret_scan.highest_entropy(F.col("t"))).first()[0]
    assert got == pytest.approx(want)


def test_licenses(spark):
    rows = [(1, f"{prose(30)}\nReleased under the  MIT license\n{prose(9)}"), (2, "Licensed under CC BY-NC 4.0."), (3, prose(60)), (4, None), (5, ""),
            (6, f"# {prose(12)}\n#\n# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated documentation\n"
                f"# files (the \"Software\"), to deal in the Software without restriction\n\n{prose(20)}")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.dice == 1} == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "MIT")}
    assert {r.doc_id for r in found} == {1, 2, 6} and all(r.notices == 1 for r in found)


def best_dice(text: str) -> float:
    """The greatest coefficient of any template with any stretch of the text that is as long."""

    def pairs(of: str) -> list[tuple[str, str]]:
        return list(pairwise(re.findall(r"[^\W_]+", of.lower())))

    best, held = 0.0, pairs(text)
    for _, wording in license_scan.TEMPLATES:
        length, own = len(pairs(wording)), set(pairs(wording))
        for start in range(len(held)):
            window = held[start : start + length]
            shared, others = len(own & set(window)), sum(pair not in own for pair in window)
            best = max(best, 2 * shared / (shared + others + len(own)))
    return best


def test_license_coefficients_equal_plain_ones(spark):
    texts = [None, "", "MIT", "released under the MIT", "Copyright 2020 Foo. Released under the MIT License.", "of the of the " * 50]
    for _, wording in license_scan.TEMPLATES:
        for changes in (0, 1, 3):
            words = wording.split()
            for at in RANDOM.sample(range(len(words)), min(changes, len(words) // 4)):
                words[at] = RANDOM.choice(["", "changed", f"{words[at]} added"])
            texts.append(f"{prose(12)} {' '.join(words)} {prose(RANDOM.choice([0, 9]))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("license", F.lit("clashes"))
    found: dict[int, float] = {}
    for row in license_scan.scan_licenses(docs.union(docs)).collect():
        assert row.notices == 1
        found[row.doc_id] = max(found.get(row.doc_id, 0), row.dice)
    plain = {i: best_dice(text or "") for i, text in enumerate(texts)}
    assert found == pytest.approx({i: dice for i, dice in plain.items() if dice >= license_scan.LEAST_DICE})


def test_neighbouring_notices_all_count(spark):
    lines = ["Released under the MIT License.", "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0."]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, f"{prose(9)}. ".join([lines[0]] * 5))], "doc_id bigint, text string")
    found = {(r.doc_id, r.license, r.notices) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {(1, "MIT", 1), (1, "CC-BY-4.0", 1), (1, "CC-BY-SA-4.0", 1), (2, "MIT", 5)}


def test_toxicity_on_held_out_texts():
    # Made up for the test: harmless words stand for insults.
    insults = ["grumblewort", "sockmuncher", "fiddlebrain"]

    def toxic() -> str:
        words = prose(60).split()
        for at in RANDOM.sample(range(60), 5):
            words[at] = RANDOM.choice(insults)
        return " ".join(words)

    model = toxicity.train([toxic() for _ in range(80)], [prose(60) for _ in range(300)])
    assert sum(model.score(toxic()) >= 0.5 for _ in range(50)) >= 47
    assert sum(model.score(prose(60)) >= 0.5 for _ in range(50)) <= 1
    assert model.score("") == 0 and toxicity.train([], ["a"]).score("b") == 0


def test_telling_parts_are_what_only_toxic_texts_repeat():
    # Made up for the test: a harmless word stands for an insult.
    common = prose(400)
    texts = [toxicity.plain(f"{common} grumblewort {prose(5)}") for _ in range(40)]
    parts = toxicity.telling_parts(texts, [toxicity.plain(f"{common} {prose(300)}") for _ in range(40)])
    assert parts.count(toxicity.plain("grumblewort")) == 40
    assert toxicity.telling_parts(texts, texts) == toxicity.telling_parts([], texts) == []


def test_toxicity_learns_from_whole_texts_and_takes_empty_tables(spark):
    # Made up for the test: the telling words stand behind 9000 characters.
    rows = [(i, " ".join([LONG[i * 7 : i * 7 + 9000], *["sockmuncher fiddlebrain"] * (60 if i % 3 == 0 else 0)])) for i in range(90)]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(90)) and scores[90] == scores[91] == 0
    empty = toxicity.fit_toxicity(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs.limit(0), empty).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, empty).collect()} == {0.0}


def test_ranks_are_gapless_for_a_hot_key(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 5).alias("k"))
    found = ranks.add_ranks(rows, "k", F.xxhash64("id"), ["id"], "n", 16).collect()
    for key in {r.k for r in found}:
        assert sorted(r.n for r in found if r.k == key) == list(range(sum(r.k == key for r in found)))


def test_empty_tables(docs, vocabulary):
    none = docs.limit(0)
    for found in (token_counts.count_tokens(none, vocabulary), quality.score_quality(none), simhash.near_duplicates(none), mixing.mix(none),
                  packing.pack_documents(none, vocabulary), sharding.assign_shards(none), fingerprints.fingerprint_edits(none),
                  secret_scan.secret_report(none), license_scan.scan_licenses(none)):
        assert found.count() == 0


def test_versions_of_a_licence_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
              "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    docs = spark.createDataFrame([(version, notice.format(version)) for version in (2, 3)], "doc_id int, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(2, "GPL-2.0"), (3, "GPL-3.0")}
