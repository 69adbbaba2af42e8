"""Document operators on small tables that are made up here, odd rows included."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quire.llm import decontamination, host_rules, language, licenses, packing, quality, simhash

WORDS = [a + b for a in ("an", "be", "co", "du", "el", "fa") for b in ("ra", "ti", "no", "ma", "le", "su", "vo")]
DOCS = "doc_id long, text string, source string, lang string, kept string, _good string"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(i) for i in range(12)]
    texts += [texts[0], texts[1].replace(texts[1].split()[30], "changed", 1), None, "", " \n ", "one", "x" * 50_000, prose(99, 9_000), "A\\n" * 3 + "<|endoftext|> I'm 42."]
    rows = [(i, t, None if i == 3 else "host", None, "k", "g") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs).toPandas()
    texts = {r.doc_id: r.text for r in docs.collect()}

    def bits(text):
        words = (text or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: bits(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:  # the smallest reachable id spreads by one link a pass
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert len(rows) == len(texts) + 1
    assert all(int(f, 16) == prints[i] and len(f) == 16 and c == group[i] for i, f, c in rows.itertuples(index=False))
    left = {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()}
    assert left == set(group.values())


def test_different_texts_under_one_id_are_different_documents(spark):
    item = prose(40, 30)
    rows = [(i, prose(s)) for s, i in enumerate([None, None, None, 7, 7, 7, 8])]
    rows += [rows[0], rows[3], (None, item), (7, prose(41) + "\n" + item)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in simhash.keep_one_of_each_group(texts).collect()]
    assert len(left) == len(set(rows)) and set(left) == set(rows)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = [tuple(r) for r in decontamination.drop_leaks(texts, items).collect()]
    assert sorted(clean, key=str) == sorted(rows[:-2], key=str)


def test_fingerprints_near_each_other_are_grouped_in_a_large_cluster(spark):
    rng = random.Random(5)
    near = {0} | {sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(300)}
    values = [v - (1 << 64) if v >> 63 else v for v in near]
    items = spark.createDataFrame([(v, v) for v in values], "id long, fp long")
    groups = simhash.near_components(items, 4, simhash.within_distance).toPandas()
    assert set(groups["node"]) == set(values) and set(groups["component"]) == {min(values)}


def test_packing_is_gapless_and_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_documents(docs, path, 512).toPandas()
    plain = Tokenizer.from_file(path)
    want = {}
    for row in docs.collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        for at in range(0, len(ids), 512):
            want[row.doc_id, at // 512] = (at, len(ids[at : at + 512]), zlib.crc32(np.array(ids[at : at + 512], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows.itertuples()} == want
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 512


def test_ids_of_odd_chunks_equal_plain_tokenising():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = packing.ChunkTokenizer(file.read())
    rng = random.Random(4)
    texts = ["ßİ> İstanbul", "it's x's... don't.'", "ΑΣ Σ", "a--b c--", "<|endoftext|> hi<|x", "e\u0338 9a. a`", None, ""]
    texts += ["".join(rng.choice("abZéßİ'.,$ <|>\u0301½९") for _ in range(rng.randint(1, 12))) for _ in range(2000)]
    for group in ([texts[0]], texts):
        want = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in group]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.ids(group)] == want


def test_best_fit_places_every_rank_once():
    rng = random.Random(3)
    counts = {length: rng.randint(1, 50) for length in rng.sample(range(1, 101), 60)}
    runs = packing.match_lengths(counts, 100)
    total = sum(length * n for length, n in counts.items())
    opened = max(first for _, _, first, _ in runs)
    assert {length: 0 for length, rank, _, _ in runs if rank == 0}.keys() == counts.keys()
    assert opened + 1 <= 1.1 * total / 100 + 50


def test_leaks_are_found_and_clean_text_is_left(spark, docs):
    item = "What " + prose(500, 12) + " The answer " + prose(501, 8)
    planted = docs.select("doc_id", "text").limit(0).unionByName(
        spark.createDataFrame([(1, prose(7) + "\n" + item + "\n" + prose(8, 300)), (2, prose(9)), (3, None), (4, item.upper()), (5, "the answer")], "doc_id long, text string")
    )
    items = spark.createDataFrame([(10, item), (11, prose(600, 30)), (12, None), (13, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(planted, items).collect()} == {(1, 10), (4, 10)}
    assert {r.doc_id for r in decontamination.drop_leaks(planted, items).collect()} == {2, 3, 5}
    assert decontamination.find_leaks(planted, items.limit(0)).isEmpty()


def test_items_with_a_changed_word_are_found(spark):
    question, answer = prose(700, 12), prose(701, 9)
    items = [(1, f"{question} {answer}"), (2, prose(702, 14) + " Er.")]
    around = prose(710, 80), prose(711, 80)
    edits = [(1, question.split()[6]), (1, answer.split()[4]), (2, "Er."), (2, items[1][1].split()[7])]
    texts = [(n, "\n".join([around[0], dict(items)[i].replace(word, "other", 1), around[1]])) for n, (i, word) in enumerate(edits)]
    # A question with quite another answer is no leak.
    texts.append((len(edits), f"{around[0]} {question} {prose(703, 9)}"))
    found = decontamination.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(n, i) for n, (i, _) in enumerate(edits)}


def test_a_split_index_gives_the_same_scores(spark):
    items = spark.createDataFrame([(i, f"{prose(800 + i, 9 + i)} {prose(i, 7)}") for i in range(30)] + [(30, None), (31, "?")], "item_id long, text string")
    texts = items.select(F.col("item_id").alias("doc_id"), F.concat("text", F.lit(" " + prose(900, 50))).alias("text"))
    whole, split = (sorted(map(tuple, decontamination.find_leaks(texts, items, 0.3, items_per_part=n).collect())) for n in (100, 5))
    assert len(whole) >= 30 and [r[:3] for r in whole] == [r[:3] for r in split]
    assert [r[3:] for r in whole] == [pytest.approx(r[3:], abs=1e-5) for r in split]


def test_texts_without_letters_have_no_language():
    model = language.ByteConvolutions(["de", "en"])
    assert [name for name, _ in model.predict(["½ ² ①", "", None, "12 _", "a"])][:4] == ["und"] * 4 and model.predict(["1 é"])[0][0] != "und"


def test_host_rules_count_as_a_plain_reading_does(docs):
    rows = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    for row in docs.collect():
        words = (row.text or "").split()
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 1000 else None
        got = rows[row.doc_id]
        assert got.n_words == len(words) and got.word_chars == sum(map(len, words))
        assert repeated is None or got.n_repeat_words == len(repeated)
        assert got.base_failed == (len(words) < 10 or 100 * got.n_repeat_words > 20 * len(words))


def test_hosts_that_fail_often_lose_their_good_documents(spark):
    good, bad = prose(1) + "\n#a $b\n\n#a $b\n \n ", "too short"
    hosts = {"clean": (40, 1), "junk": (2, 40), "small": (1, 1), None: (1, 9)}
    rows = [(h, t) for h, (n_good, n_bad) in hosts.items() for t in [good] * n_good + [bad] * n_bad]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    out = {r.doc_id: r for r in host_rules.apply_host_rules(docs).collect()}
    rates = [1 / 41, 40 / 42, 1 / 2]
    mean = sum(rates) / 3
    weight = max(1, mean * (1 - mean) / (sum((r - mean) ** 2 for r in rates) / 3) - 1)
    shrunk = {h: (hosts[h][1] + mean * weight) / (sum(hosts[h]) + weight) for h in hosts if h}
    for i, (host, text) in enumerate(rows):
        assert out[i].base_failed == (text == bad) and out[i].kept == (text == good and shrunk.get(host, 0) <= 0.5)
        assert out[i].host_rate == (pytest.approx(shrunk[host]) if host else None)
        assert (out[i].n_symbols, out[i].n_dup_lines) == ((4, 1) if text == good else (0, 0))
    assert shrunk["clean"] < 0.5 < shrunk["junk"]


def test_models_without_labels_have_defined_results(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).toPandas()
    assert len(scores) == docs.count() and (scores["score"] == 0.5).all()
    found = language.identify_languages(docs, language.fit_language_model(docs)).toPandas()
    assert (found["lang_pred"] == "und").all() and len(found) == docs.count()


def test_models_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left")
    scored = quality.classify_documents(spark, folder).where("held_out").join(truth, "doc_id").where("quality IS NOT NULL")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.95
    named = language.identify_documents(spark, folder).where("held_out").join(truth, "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.95


def test_licenses_by_sentence_sequence(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright notice and this permission "
        "notice shall be included in all copies. The software is provided \"as is\", without warranty of any kind."
    )
    texts = [mit, "Text. Licensed under the Apache License, Version 2.0.", "Nothing here.", None, "", "You may obtain a copy of the License at http://example.org"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in rows] == [["MIT"], ["Apache-2.0"], [], [], [], []]
    assert rows[5].unexplained == ["apache-2-copy"]


def test_usual_wordings_of_common_licenses(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = [
        (gpl.format("", 3), ["GPL-3.0"]), (gpl.format("Lesser ", 2.1), ["LGPL-2.1"]), (gpl.format("Affero ", 3), ["AGPL-3.0"]),
        ("This work is licensed under the Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", ["CC-BY-NC-SA-3.0"]),
        ("It is licensed under the Apache License 2.0.", ["Apache-2.0"]), ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", ["ISC"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]), ("Released under CC0 1.0.", ["CC0-1.0"]),
        ("// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0)\nint x;", ["MIT", "GPL-2.0"]),
        ("The driver has no license.", []),
    ]
    texts = [(n, text) for n, (text, _) in enumerate(cases)] + [(len(cases), "Licensed under the Example Community License.")]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.licenses, r.unexplained) for r in rows[:-1]] == [(names, []) for _, names in cases]
    assert rows[-1].licenses == [] and rows[-1].unexplained == ["licensed under the example community license"]
