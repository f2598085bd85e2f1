"""Document operators against brute force, exact round trips and held-out labels, odd rows included."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import licenses, mixing, packing, quality, sequences, simhash, toxicity
from tidemark.llm.tokens import WordTokenizer, tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, score int, row string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Rows made up for the tests: nulls, empty and long texts, ties, repeats, columns that operators also name."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(200)]
    base = " ".join(draw.choices(words, k=300))
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60))), f"s{i % 3}", i, "x") for i in range(60)]
    rows += [(100 + i, base + f" end{i}", "s0", None, None) for i in range(5)]
    rows += [(None, "no id here", None, 1, "y"), (200, None, "s1", 1, "y"), (201, "", None, 1, "y"), (202, " \n ", "s1", 1, "y")]
    rows += [(300, "ABC def ghi jkl", "s2", 1, "y")] * 3 + [(301, "é " * 9000, "s2", 1, "y")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_fingerprint_is_the_majority_of_shingle_hash_bits(spark):
    hashes = [spark.range(1).select(F.xxhash64(F.lit(x))).first()[0] & (2**64 - 1) for x in ("a b c", "b c d", "c d c")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint(b" A b\tC d\nc") == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("tile_rows", [4096, 8])
def test_simhash_components_equal_brute_force(spark, tile_rows):
    draw = random.Random(1)
    centres = [draw.getrandbits(64) for _ in range(40)]
    bits = {c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for c in centres for _ in range(12)}
    bits = sorted(x - 2**64 if x >> 63 else x for x in bits)
    found = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in bits], "bits bigint"), 3, tile_rows)
    roots = {row.node: row.root for row in simhash.connected(found, "test").collect()}
    group = {x: x for x in bits}
    for _ in bits:  # spread the smallest member until nothing changes
        new = {x: min(group[y] for y in bits if (x ^ y).bit_count() <= 3 or (x ^ y) < 0 and ((x ^ y) & (2**64 - 1)).bit_count() <= 3) for x in bits}
        if new == group:
            break
        group = new
    assert {x: roots.get(x, x) for x in bits} == group


def test_one_document_of_each_near_duplicate_group_stays(odd_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    ids = [row.doc_id for row in kept.collect()]
    assert ids.count(300) == 1 and ids.count(100) == 1 and not {101, 102} & set(ids)
    assert sum(i in (200, 201, 202) for i in ids) == 1 and None in ids


def test_quality_scores_tell_good_from_bad_on_held_out_rows(spark):
    draw = random.Random(5)
    good = [" ".join("".join(draw.choices("abcdeinorst", k=draw.randint(2, 9))) for _ in range(80)) + "." for _ in range(150)]
    bad = [" ".join([draw.choice(["SPAM!!", "buy###", "x"])] * 80) for _ in range(150)]
    rows = [(i, text, int(i < 150)) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 2] + [(None, 1), (999, 0)], "doc_id bigint, quality int")
    scores = {row.doc_id: row.score for row in quality.quality_scores(docs, quality.fit_quality(docs, labels)).collect()}
    assert len(scores) == 302 and all(0 <= score <= 1 for score in scores.values())
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i % 2 == 0]) > 0.97


def test_isotonic_levels_never_fall():
    assert quality.isotonic(np.array([0.0, 1, 0, 1]), np.array([1.0, 1, 1, 2])).tolist() == [0, 0.5, 0.5, 1]


def test_toxicity_finds_unseen_forms_of_toxic_words(spark):
    draw = random.Random(7)

    def text(toxic: bool) -> str:
        words = ["".join(draw.choices(["ta", "ro", "mi", "ne"], k=3)) for _ in range(60)]
        if toxic:  # made-up insult stem with random endings
            words[10::20] = ["gruzzk" + "".join(draw.choices("aeiou", k=3)) for _ in words[10::20]]
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (900, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, k) for i, _, k in rows if i < 400] + [(None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {row.doc_id: row.score for row in toxicity.toxicity_scores(docs, model).collect()}
    assert scores[900] < toxicity.THRESHOLD
    assert all((scores[i] >= toxicity.THRESHOLD) == bool(k) for i, _, k in rows if i >= 400)


def test_missed_toxic_texts_do_not_condemn_all_texts_without_evidence():
    model = toxicity.ToxicityModel()
    model.calibrate(np.array([0.0] * 100 + [0.1, 0.2, 3.0]), np.array([0] * 90 + [1] * 10 + [0, 0, 1]))
    assert model.score([None])[0] == pytest.approx(10 / 102)


@pytest.mark.parametrize("fit, keep", [(quality.fit_quality, quality.of_good_quality), (toxicity.fit_toxicity, toxicity.not_toxic)])
def test_without_labels_every_document_stays_unchanged(spark, odd_docs, fit, keep):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    kept = keep(odd_docs, fit(odd_docs, labels))
    assert sorted(kept.collect(), key=str) == sorted(odd_docs.collect(), key=str)


def test_targets_stop_at_three_times_a_source():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 100})
    assert targets["a"] == 30 and targets[None] == 300 and targets["b"] == pytest.approx(780)


def test_flow_prefers_fewer_repetitions():
    taken = mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 20, "b": 10})
    assert taken == {("a",): 20, ("a", "b"): 10}
    assert mixing.route({("a", "b"): 50, ("a",): 50}, {"a": 50, "b": 50}) == {("a", "b"): 50, ("a",): 50}


def test_any_document_can_close_the_last_gap_of_a_source(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POOL", 1)  # leaves the gap to the documents further on
    sizes = [997] * 40 + list(range(10, 400, 10))
    rows = [(i, "w " * size, source) for source in ("a", None) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixing.mixed(docs, F.array("source")).groupBy("row.source", "target").agg(
        F.sum(F.col("copies") * mixing.word_count("row.text")).alias("words")).collect()
    assert len(taken) == 2 and all(abs(row.words - row.target) <= 10 for row in taken)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rows = [(i, "word " * (1 + i % 40), "abc"[min(i % 10, 2)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mixed(docs, F.array("source")).select("row.*", "copies", "target").toPandas()
    words = mixed["text"].map(lambda text: len(text.split())) * mixed["copies"]
    for source, own in mixed.groupby("source"):
        assert abs(words[own.index].sum() - own["target"].iloc[0]) <= 2, source
    assert mixed["copies"].max() <= 3
    again = mixing.mixed(docs.repartition(7), F.array("source")).select("row.doc_id", "copies").toPandas()
    assert dict(zip(mixed.doc_id, mixed.copies)) == dict(zip(again.doc_id, again.copies))


def test_running_sums_cross_blocks_of_slots(spark):
    rows = [(pattern, slot, slot % 7, 1 + slot % 3) for pattern in (1, 2) for slot in range(0, 5000, 331 * pattern)]
    slots = spark.createDataFrame(rows, "pattern bigint, slot bigint, words bigint, docs bigint")
    expected = {
        (p, s, sum(r[2] for r in rows if r[0] == p and r[1] <= s), words,
         sum(r[3] for r in rows if r[0] == p and r[1] < s))
        for p, s, words, _ in rows
    }
    assert {tuple(row) for row in mixing.with_running_sums(slots).collect()} == expected


def test_word_tokenizer_equals_the_tokenizer():
    texts = ["it's I'M we'll", "a b c\u0085d", "x\x1cy \x1f z", "ΣΑΣ ΟΔΟΣ", "İstanbul K Å éa", "日本語 テスト。中文abc",
             "ok!! ...$$ 12 3a4 ²½", "<|endoftext|> hi", "A<|ENDOFTEXT|>b<|startoftext|>c", "a\x00b ​", "ﬁ ǅ ß ẞ", "", " \n ", None]
    plain = Tokenizer.from_file(tokenizer_path())
    found = WordTokenizer(tokenizer_path()).encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_plan_uses_every_piece_once_and_wastes_little():
    draw = np.random.default_rng(2)
    lengths, counts = np.unique(np.clip(draw.lognormal(5, 1.5, 5000).astype(int), 1, 4096), return_counts=True)
    plan = packing.packing_plan(dict(zip(lengths.tolist(), counts.tolist())))
    used = dict.fromkeys(lengths.tolist(), 0)
    for content, times in plan:
        assert sum(length * n for length, n in content.items()) <= 4096
        for length, n in content.items():
            used[length] += n * times
    assert list(used.values()) == counts.tolist()
    assert sum(times for _, times in plan) <= -(-int(lengths @ counts) // 4096) + 1
    assert packing.packing_plan({3: 1, 5: 1, 2: 1}, 10) == [({5: 1, 3: 1, 2: 1}, 1)]


def test_packed_pieces_cover_documents_without_gaps(odd_docs):
    tokenizer = tokenizer_path()
    rows = packing.packed(packing.pieces(odd_docs, tokenizer, 256), 256).toPandas()
    plain = Tokenizer.from_file(tokenizer)
    texts = [row.text or "" for row in odd_docs.collect()]
    assert rows["length"].sum() == sum(len(plain.encode(text, add_special_tokens=False).ids) + 1 for text in texts)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 256
    empty = rows[rows.doc_id == 200].iloc[0]
    assert empty.ids_crc32 == zlib.crc32((1).to_bytes(4, "little"))


def test_packed_sequences_round_trip(odd_docs):
    plain = Tokenizer.from_file(tokenizer_path())
    parts = {}
    for row in sequences.packed_sequences(odd_docs.dropDuplicates(["doc_id"]), tokenizer_path(), 128).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        assert len(ids) == row.cumulative_lengths[-1] <= 128
        for i, (doc_id, start) in enumerate(zip(row.doc_ids, row.positions, strict=True)):
            parts[doc_id, start] = ids[row.cumulative_lengths[i] : row.cumulative_lengths[i + 1]].tolist()
    for row in odd_docs.dropDuplicates(["doc_id"]).collect():
        own = [x for key in sorted((k for k in parts if k[0] == row.doc_id), key=lambda k: k[1]) for x in parts[key]]
        assert own == [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]


def test_license_notices_are_told_apart(spark):
    rows = [(1, "Intro.\nReleased under the MIT License.\nMore"), (2, "This work is licensed under the GNU General Public License, version 2."),
            (3, "My driving licence was renewed."), (4, None), (5, ""), (None, "licensed under cc by-nc 4.0."),
            (6, "This work is licensed under the GNU General Public License, version 9.")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(row.doc_id, row.license, row.start) for row in found} == {(1, "MIT", 7), (2, "GPL-2.0", 0), (None, "CC-BY-NC-4.0", 0)}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""


def notices_in(text: str) -> list[tuple[str, str]]:
    found = licenses.NoticeFinder(licenses.NOTICES).find(text)
    return [(license_id, text[start : start + length]) for start, length, license_id, *_ in found]


@pytest.mark.parametrize("mark", ["", " * ", "# ", "rem "])
def test_notices_may_be_wrapped_and_commented(mark):
    for notice, license_id in ((MIT, "MIT"), (BSD, "BSD")):
        text = "\n".join(mark + line for line in ["Some code", *notice.split("\n"), "More text"])
        (found,) = notices_in(text)
        assert found[0].startswith(license_id) and found[1].startswith(notice[:20])


@pytest.mark.parametrize("text, license_id", [
    ("Licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("Licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("Licensed under the GNU General Public License, version 3.", "GPL-3.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("SPDX-License-Identifier: EPL-2.0", "EPL-2.0"),
    (licenses.NOTICES["ISC"][0], "ISC"),
    (licenses.NOTICES["BSD-2-Clause"][0], "BSD-2-Clause"),
    (licenses.NOTICES["BSD-3-Clause"][0], "BSD-3-Clause"),
])
def test_similar_licenses_are_told_apart(text, license_id):
    assert [found for found, _ in notices_in(text)] == [license_id]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under the MIT License or the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
    ("Code: released under the MIT License. Text: licensed under CC BY 4.0. " * 2, ["MIT", "CC-BY-4.0"] * 2),
])
def test_every_notice_of_a_line_is_found(text, expected):
    assert [found for found, _ in notices_in(text)] == expected


def test_operators_accept_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == simhash.without_near_duplicates(docs).count() == 0
    assert packing.packed(packing.pieces(docs, tokenizer_path())).count() == 0
    assert sequences.packed_sequences(docs, tokenizer_path()).count() == licenses.license_notices(docs).count() == 0
    assert mixing.mixed_documents(docs, F.array("source")).count() == 0
    assert quality.quality_scores(docs, quality.QualityModel()).count() == 0


def test_word_count_matches_the_pattern(odd_docs):
    rows = odd_docs.select("text", mixing.word_count().alias("n")).collect()
    assert all(row.n == len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in rows)
    assert os.environ["TOKENIZER_DIR"]
