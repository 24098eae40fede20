"""Corpus operators against brute force, exact round trips and small made-up rows:
NULL and empty texts, ties, copies, empty tables and columns with clashing names."""

import os
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from webtrail.llm import bpe, jobs, langid, licenses, minhash, mixing, neighbours, pii, quality, toxicity, warc

WORDS = "over the old stone bridge a quiet river runs down to the wide and sunny green valley below".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS * 400)
    texts = [None, "", " \n\t", "one two", "one two", " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:-1] + ["x"]), long]
    rows = [(n, t, "en", None if n % 2 else "a", None) for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).withColumn("n_tokens", F.lit("clash"))


def test_tokens_equal_the_library_and_decode_exactly(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    ours = bpe.Tokenizer(jobs.tokenizer_file())
    back = bpe.Decoder(jobs.tokenizer_file())
    for text in ["", "a" * 3000, "it's  5²½ é漢 x<|endoftext|> y\n\n", "ha" * 900 + " the", "\x1c\x85  b"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert back.decode(ours.encode(text)) == library.decode(ids, skip_special_tokens=False)
    rows = bpe.decode(bpe.encode(docs, jobs.tokenizer_file()), jobs.tokenizer_file()).collect()
    assert all(r["decoded"] == (r["text"] or "") and r["score"] == "clash" for r in rows)
    once = bpe.round_trip(docs, jobs.tokenizer_file()).drop("exact")
    assert sorted(once.collect(), key=lambda r: r["doc_id"]) == sorted(rows, key=lambda r: r["doc_id"])


def test_patterns_find_what_plain_expressions_find():
    text = "a.b@c.d.e, 1.2.3.4.5 300.1.1.1, 4111-1111 1111 1111 +1 (743) 555-3824 x@y"  # made-up data
    assert [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)] == [
        ("email", "a.b@c.d.e"), ("ip", "1.2.3.4"), ("card", "4111-1111 1111 1111"), ("phone", "+1 (743) 555-3824"),
    ]


def test_patterns_equal_the_plain_expressions_on_random_strings():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
        "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def right(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in found.split("."))
        if kind == "card":
            doubled = [d if n % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for n, d in enumerate(reversed(digits))]
            return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(list("0123456789" + signs), rng.integers(1, 60))) for signs in ("..", "@a.b", " -", "+ ().") for _ in range(4000)]
    texts += [f"1.2.3.{'0' * 5000}", f"1.2.3.{'0' * 5000}255 ", f"{'0' * 9000}.1.1.256", "9" * 6000]
    for text in texts:
        spans = [(k, m.start(), m.end()) for k, p in plain.items() for m in re.finditer(p, text) if right(k, m[0])]
        assert pii.pattern_spans(text) == sorted(spans, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_carrier_texts_are_few_and_different(spark):
    texts = [f"{WORDS[n % 18]} {n}" for n in range(pii.CARRIER_TEXTS + 50)] + ["one copied text"] * 2000
    df = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "text string")
    sample = [r["text"] for r in pii.carrier_texts(df).collect()]
    assert len(sample) == len(set(sample)) == pii.CARRIER_TEXTS
    assert pii.carrier_texts(df.limit(0)).count() == 0


def test_network_adds_spans_and_skipped_windows_lose_none(docs):
    model = pii.train(pii.labelled_examples([]))
    held_out = pii.labelled_examples([], seed=5)[:300]
    texts = [t for t, _ in held_out]
    found = pii.model_spans(model, texts)
    right = sum(len(set(f) & set(s)) for f, (_, s) in zip(found, held_out, strict=True))
    assert right >= 0.8 * sum(len(s) for _, s in held_out)
    everywhere = lambda t: range(0, max(len(t), 1), pii.STRIDE)
    long = [" ".join(texts)]
    assert pii.model_spans(model, long) == pii.model_spans(model, long, everywhere)
    masked = pii.masked(pii.find(docs, model)).collect()
    assert {r["doc_id"]: r["text"] for r in masked} == {r["doc_id"]: r["text"] for r in docs.collect()}


def test_languages_on_held_out_texts(docs):
    german = "der alte fluss unter einer kleinen stadt und das helle tal mit den vielen hohen tannen".split()
    mix = lambda words, seed: " ".join(np.random.default_rng(seed).permutation(words))
    texts = [mix(w, n) for n in range(60) for w in (WORDS, german)]
    model = langid.train(texts, ["en", "de"] * 60, rounds=80)
    share = langid.predict(model, [mix(WORDS, 99), mix(german, 99)])
    assert [model.languages[n] for n in share.argmax(axis=1)] == ["en", "de"]
    rows = {r["doc_id"]: r["lang_pred"] for r in langid.identify(docs, model).collect()}
    assert rows[0] == rows[1] == rows[2] == "und" and rows[5] == "en"
    assert {r["lang_pred"] for r in langid.identify(docs, None).collect()} == {"und"}


def test_copies_take_one_place_in_the_language_sample(spark):
    texts = [f"{WORDS[n % 18]} {n}" for n in range(langid.TEXTS_PER_LANGUAGE + 50)]
    df = spark.createDataFrame([(t, "en") for t in texts * 3], "text string, lang string")
    sample = [r["text"] for r in langid.training_texts(df, F.lit(True)).collect()]
    assert len(sample) == len(set(sample)) == langid.TEXTS_PER_LANGUAGE


def test_quality_counts(docs):
    rows = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(rows) == docs.count()
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)] if len(words) < 100 else []
        assert rows[row["doc_id"]]["n_words"] == len(words)
        assert len(windows) == len(set(windows))
    assert rows[8]["n_repeat_words"] == rows[8]["n_words"] and rows[8]["base_failed"]


def test_near_texts_equal_all_pairs(docs):
    rows = {r["doc_id"]: r for r in minhash.near_duplicates(docs, 50).collect()}
    sets = {r["doc_id"]: set(minhash.shingles(r["text"] or "").tolist()) for r in docs.collect()}
    group = {n: n for n in sets}
    for _ in sets:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 50 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    assert {n: r["component_id"] for n, r in rows.items()} == group
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.1, base[:3]])
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [None] * 16, 1)]
    rows = [(n, v.tolist(), n % 2) for n, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in neighbours.near_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2
    links = ((unit @ unit.T >= 0.93) & same).sum(axis=1) - 1
    assert [found[n] for n in range(len(unit))] == links.tolist()
    assert all(found[n] == 0 for n in range(900, 905))


def test_disguised_words_are_restored_and_scored(spark):
    # Made-up insults in made-up texts.
    rows = [(n, " ".join([WORDS[n % 18], "blockhead" if n % 2 else "gardener", *WORDS[n % 7 :]]), n % 2) for n in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic"), F.lit(True))
    assert toxicity.restore(model, "you bl0ckh3ad") == "you blockhead"
    assert toxicity.restore(model, "b.l.o.c.k.h.e.a.d") == "blockhead"
    sentence = "the river runs down to the old blockhead below the bridge"
    for times in (1, 40):
        spelled = " ".join(" ".join([sentence] * times).replace(" ", ""))
        assert toxicity.restore(model, spelled).split() == sentence.split() * times
        assert toxicity.score(model, toxicity.restore(model, spelled)) >= 0.5
    assert toxicity.restore(model, f"bl{'o' * 5000}ckhead") == "blockhead"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a bl0ckhead"), (4, "a gardener")], "doc_id long, text string")
    assert {r["doc_id"]: r["predicted"] for r in toxicity.rate(odd, model).collect()} == {1: 0, 2: 0, 3: 1, 4: 0}


def test_the_character_model_counts_every_document(spark):
    texts = [f"zq{chr(97 + n % 26)} river{chr(97 + n // 26)}" for n in range(400)] * 2 + [None, "", "да 漢字 да", "да"]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id long, text string")
    model = toxicity.character_model(df)
    count = {}
    for word, times in Counter(w for t in texts for w in set((t or "").split())).items():
        if times > 1 and word.isascii():
            for at in range(len(word) + 1):
                key = f"  {word} "[at : at + 3]
                count[key] = count.get(key, 0) + times**0.5
    pair = Counter()
    for key, n in count.items():
        pair[key[:2]] += n
    assert model == {key: pytest.approx(np.log(n / (pair[key[:2]] + 1))) for key, n in count.items()}
    assert toxicity.character_model(df.limit(0)) == {}


def test_the_best_path_is_the_best_of_all_paths(spark):
    """Viterbi against every way through the lattice of short disguised words."""
    df = spark.createDataFrame([(n, f"{w} {v}") for n, (w, v) in enumerate(zip(WORDS * 4, WORDS[3:] * 4))], "doc_id long, text string")
    model = toxicity.Model(toxicity.character_model(df), {}, {})

    def every_path(signs, state="  ", score=0.0, text=""):
        if not signs:
            yield score + (0.0 if state[-1] == " " else model.trigrams.get(state + " ", toxicity.UNSEEN)), text
            return
        for letter, cost in toxicity._ways(signs[0], state):
            if letter == " " and state[-1] == " ":
                continue
            step = model.trigrams.get(state + letter, toxicity.UNSEEN) if letter else 0.0
            after = "  " if letter == " " else (state + letter)[-2:]
            yield from every_path(signs[1:], after, score + cost + step, text + letter)

    for disguised in ("r1v3r", "br.id.ge", "s70ne", "v@l.l3y", "s u n n y", "0ld riv3r", "gr33n"):
        best = max(score for score, _ in every_path(disguised))
        assert toxicity.restore_word(model, disguised) in {t for score, t in every_path(disguised) if score >= best - 1e-9}


def test_signs_at_the_end_of_a_word_are_restored(spark):
    # Made-up insults in made-up texts.
    rows = [(n, " ".join([WORDS[n % 18], "troll" if n % 2 else "gardener", *WORDS[n % 7 :]]), n % 2) for n in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df.drop("toxic"), df.select("doc_id", "toxic"), F.lit(True))
    assert toxicity.restore(model, "a tro11, tro1l! old bridge! river2") == "a troll, troll! old bridge! river2"
    assert toxicity.score(model, toxicity.restore(model, "you tro11")) >= 0.5


def test_mix_stays_within_a_block_of_its_weights(spark):
    slots = mixing.shares({"a": 5.0, "b": 3.0, None: 0.01}, 40)
    plan = mixing.cycle_plan(slots)
    for source, share in slots.items():
        done = np.cumsum([s == source for s, _, _ in plan])
        assert np.abs(done - np.arange(1, 41) * share / 40).max() < 1
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").alias("source"))
    rows = mixing.mix(df).collect()
    assert len({r["position"] for r in rows}) == len(rows) == 3000
    assert mixing.mix(df.limit(0)).count() == 0


def test_audit_locates_damage(spark):
    rows = [(f"f{n % 3}", n * 100_000, bytearray([n % 250])) for n in range(300)]
    schema = "file string, offset long, record binary"
    left = spark.createDataFrame(rows, schema)
    broken = [r if n != 7 else (*r[:2], bytearray(b"?")) for n, r in enumerate(rows) if n != 50]  # deliberately damaged
    found = warc.audit(left, spark.createDataFrame([*broken, ("g", 5, None)], schema)).collect()
    assert {(r["file"], r["offset"], r["damage"]) for r in found} == {
        ("f1", 700_000, "changed"), ("f2", 5_000_000, "missing"), ("g", 5, "extra"),
    }
    assert warc.audit(left, left).count() == 0


def test_audit_reports_extra_and_lost_copies(spark):
    schema = "file string, offset long, record binary"
    rows = [("f", n, bytearray([n])) for n in range(5)]
    once, more = spark.createDataFrame(rows, schema), spark.createDataFrame([*rows, rows[2], rows[2]], schema)
    places = lambda found: [(r["file"], r["offset"], r["damage"]) for r in found.collect()]
    assert places(warc.audit(once, more)) == [("f", 2, "extra")]
    assert places(warc.audit(more, once)) == [("f", 2, "missing")]
    assert places(warc.audit(more, more)) == places(warc.audit(once.limit(0), once.limit(0))) == []


def test_a_rare_label_excuses_no_text(spark):
    rng = np.random.default_rng(3)
    prose = [" ".join(rng.permutation(WORDS * 5)) for _ in range(40)]
    junk = " ".join(f"{n}#%{n * 7}" for n in range(100))  # made-up signs and digits
    rows = [(n, t, "en") for n, t in enumerate(prose)] + [(100, junk, "xx"), (101, junk, None), (102, junk, "xx")]
    found = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert [n for n, kept in found.items() if not kept] == [100, 101, 102]


def test_quality_counts_equal_plain_python(spark):
    rng = np.random.default_rng(6)
    pieces = ["a", "bb", "é#", "$5", " ", "  ", "\n", "\t", "\n\n", "\x0b", "\u00a0", "a b a b a b a b a b a b"]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 80))) for _ in range(300)]
    df = spark.createDataFrame([(n, t, None) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in quality.judge(df).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {n + k for n, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (row.n_symbols, row.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(repeated))


def test_licences_come_from_the_nearest_directory(spark):
    mit, apache = licenses.NOTICES["MIT"][0], licenses.NOTICES["Apache-2.0"][0]
    rows = [("LICENSE", mit), ("a/b/LICENSE.txt", apache), ("a/x.py", "code"), ("a/b/c/y.py", None), ("z.py", f"code\n{apache}"), (None, "")]
    found = {r["path"]: r["licence"] for r in licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a/b/LICENSE.txt": "Apache-2.0", "a/x.py": "MIT", "a/b/c/y.py": "Apache-2.0", "z.py": "Apache-2.0", None: None}


def test_every_word_of_a_passage_weighs_by_its_files(spark):
    ordinary, notice = "the work under way here today is for all of us", "Released under the MIT License today for all of us here"
    texts = [f"{ordinary} w{n} x{n // 2}" for n in range(3000)] + [f"{notice} x7", f"{notice} w5 only"] + ["a released mit license"] * 60
    rows = licenses.own_licences(spark.createDataFrame(list(enumerate(texts)), "n int, text string")).collect()
    assert len(rows) == len(texts)
    files = Counter(w for t in texts for w in set(t.lower().split()))
    weights = lambda t: {w: np.log((len(texts) + 1) / (1 + files[w])) + 1 for w in t.lower().split()}
    mit = weights("released under the mit license")
    size = lambda v: np.sqrt(sum(x * x for x in v.values()))
    for row in rows[3000:]:
        own = weights(row["text"])
        cosine = sum(x * own.get(w, 0) for w, x in mit.items()) / size(mit) / size(own)
        assert row["similarity"] == pytest.approx(cosine)
        assert row["own_licence"] == ("MIT" if cosine >= 0.7 else None)


def test_notices_wrapped_over_lines_are_found(spark):
    rows = []
    for name in ("MIT", "BSD-3-Clause", "GPL-3.0"):
        lines = textwrap.wrap(licenses.NOTICES[name][1], 40)
        for n, (end, lead) in enumerate([("\n", ""), ("\r\n", ""), ("\r", "# "), ("\n\n", "")]):
            rows.append((f"{name}/{n}/LICENSE", end.join(lead + line for line in ["Copyright Example", *lines, "in other words"])))
            rows.append((f"{name}/{n}/code.py", "code"))
    found = licenses.scan(spark.createDataFrame(rows, "path string, text string")).collect()
    assert len(found) == len(rows) and all(r["licence"] == r["path"].split("/")[0] for r in found)


def test_close_licences_are_told_apart(spark):
    """Every notice, as published headers word it, in capitals, and cut in half."""
    bsd = licenses.NOTICES["BSD-2-Clause"][0]
    texts = [(name, notice) for name, notices in licenses.NOTICES.items() for notice in notices]
    texts += [(name, f"code\n# {notice.upper()}\nmore code") for name, notice in texts]
    texts += [
        ("GPL-2.0", "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General"
         " Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General"
         " Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
        ("BSD-3-Clause", f"{bsd}\n\n1. Source code must keep this list.\n\n3. {licenses.NOTICES['BSD-3-Clause'][1]}"),
        ("BSD-2-Clause", f"{bsd}\n\n1. Source code must keep this list."),
        ("MIT", licenses.NOTICES["MIT"][1].split("obtaining a ")[1]),
        (None, "the program is free to all and a copy of this work may be under way"),
    ]
    # Ordinary texts, so that words have the weight they have among many files.
    texts += [(None, f"{' '.join(WORDS)} in this and that or any of it {n}") for n in range(300)]
    rows = licenses.own_licences(spark.createDataFrame(texts, "want string, text string")).collect()
    assert [(r.want, r.text) for r in rows if r.own_licence != r.want] == []


def test_a_very_long_text_keeps_its_licence(spark):
    text = "\n".join(f"{' '.join(WORDS)} {n}" for n in range(20_000)) + f"\n{licenses.NOTICES['ISC'][1]}\nend"
    (row,) = licenses.own_licences(spark.createDataFrame([(text,)], "text string")).collect()
    assert row.own_licence == "ISC"
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).count() == 0


def test_the_labelled_sample_holds_the_lowest_hashes_of_each_label(spark):
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 9 == 0).cast("int").alias("toxic"))
    hashed = labels.withColumn("h", F.xxhash64("doc_id")).collect()
    lowest = lambda toxic, n: {r.doc_id for r in sorted((r for r in hashed if r.toxic == toxic), key=lambda r: r.h)[:n]}
    sample = toxicity._sample(labels).collect()
    assert {r.doc_id for r in sample if r.toxic} == lowest(1, toxicity.TOXIC_TEXTS)
    assert {r.doc_id for r in sample if not r.toxic} == lowest(0, toxicity.CLEAN_TEXTS)
    assert toxicity._sample(labels.limit(0)).count() == 0
