"""Language, personal data, likelihood and token operators against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shopflow.llm import language_id, personal_data, pieces, text_likelihood
from shopflow.llm.boosting import fit_counted_trees, fit_trees
from shopflow.llm.rows import parts


def test_languages_held_out(spark, sf_dir):
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    found = language_id.held_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 100
    assert all(0 <= r.score <= 1 for r in found)


def test_text_without_letters_has_no_language(spark):
    docs = spark.createDataFrame([(i, "the house and the tree" if i % 2 else "das Haus und der Baum", "en" if i % 2 else "de")
                                  for i in range(40)] + [(99, "123 !?", None), (98, None, None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_languages(docs, model).collect()}
    assert found[99] == found[98] == ("und", 0.0) and found[1][0] == "en" and found[2][0] == "de"


def _peak(work):
    """What ``work`` returns, and the most bytes it held."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_language_scores_hold_few_texts_at_once():
    model = language_id.LanguageModel(["de", "en"], np.log([0.5, 0.5]),
                                      np.random.default_rng(1).normal(size=(language_id.BUCKETS, 2)).astype(np.float32))
    rows = [None, "", "12"] + [f"{i} the house and the tree " * 300 for i in range(4000)]
    text = pa.array(rows)
    language_id.score_languages(model, text[:4])
    (names, scores), peak = _peak(lambda: language_id.score_languages(model, text))
    assert peak < text.nbytes / 2
    single = [language_id.score_languages(model, text[i:i + 1]) for i in range(0, 60)]
    assert names[:60] == [n for some, _ in single for n in some] and len(names) == len(scores) == len(rows)
    assert np.allclose(scores[:60], np.concatenate([s for _, s in single]))


def test_examples_of_personal_data_hold_few_texts_at_once():
    rows = ["no such thing here " * 400 + f"write to ann{i}@example.org" for i in range(4000)]  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array([False] * len(rows)), pa.array(rows)], ["apart", "text"])
    found, peak = _peak(lambda: sum(b.num_rows for b in personal_data._all_examples(iter([batch]))))
    assert found >= len(rows) and peak < batch.nbytes / 2


def test_batches_are_cut_by_bytes():
    batch = pa.RecordBatch.from_arrays([pa.array(range(300)), pa.array(["x" * (5000 if i == 7 else i) for i in range(300)])], ["id", "text"])
    cut = list(parts(batch, 2000))
    assert pa.Table.from_batches(cut).combine_chunks().equals(pa.Table.from_batches([batch]))
    assert len(cut) > 20 and all(part.num_rows == 1 or part.nbytes <= 2000 for part in cut)
    assert not list(parts(batch.slice(0, 0)))


def test_redaction_keeps_every_row_of_a_batch_of_long_texts(spark):
    # The addresses are made up for the test.
    docs = spark.range(0, 3000, 1, 1).selectExpr("id as doc_id", "concat(repeat('no such thing here ', 200), 'ann', id, '@example.org') as text")
    clean = personal_data.without_personal_data(docs).where("text like '%here [EMAIL]'")
    assert sorted(r.doc_id for r in clean.select("doc_id").collect()) == list(range(3000))


def _plain_spans(text):
    """The strict patterns with nothing but regular expressions."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(d) for d in m[0] if d.isdigit()]
        twice = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        if 12 <= len(digits) <= 19 and sum(twice) % 10 == 0:
            found.append((*m.span(), "card"))
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_strict_spans_match_plain_patterns():
    rng = random.Random(1)
    parts = ["a", "@", ".", "1", "2", "25", "@b.c", " ", "-", "+", "(", "4111", "1.2.3.4", "é", "%"]  # made up for the test
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        assert personal_data.strict_spans(text) == _plain_spans(text)


def test_loose_forms_are_found_and_lookalikes_left(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(2)
    number = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
    rows = [(i, f"some words and {number()} more, order {rng.randrange(10**8)} or name{i}@mail.example.com here") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.fit_candidates(docs)
    spans = lambda text: [s[2] for s in personal_data.selected_spans(text, personal_data.strict_spans(text), model)]
    assert spans("ring (344) 555-6408 today") == ["phone"] and spans("write ann [at] example [dot] org now") == ["email"]
    assert spans("on 2024-05-06 we sold 12345678 of them") == []
    clean = personal_data.without_personal_data(docs).collect()
    assert all("[PHONE]" in r.text and "[EMAIL]" in r.text and "555" not in r.text.split("order")[0] for r in clean)


def test_loose_forms_in_the_texts_do_not_hide_themselves(spark):
    # All addresses and numbers are made up for the test.
    rng = random.Random(5)
    loose = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(10**4):04}"
    rows = [(i, f"some words and +1 {loose()} more, name{i}@mail.example.com, on 2024-05-{i % 28 + 1:02} we sold {rng.randrange(10**8)}. "
                f"Ring {loose()} today or {loose()} and write ann{i} [at] example [dot] org now") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = [r.text for r in personal_data.without_personal_data(docs).collect()]
    assert all(t.count("[PHONE]") == 3 and t.count("[EMAIL]") == 2 and "on 2024-05-" in t for t in clean)


def test_every_document_teaches(spark):
    # All addresses are made up for the test.
    rows = [(i, f"plain words {i} and 2024-05-06") for i in range(60_000)]
    rows += [(i, f"write to name{i}@mail.example.com now") for i in range(60_000, 60_090)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    learnt, fit = [], personal_data.fit_counted_trees
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(personal_data, "fit_counted_trees", lambda examples: learnt.extend(examples.collect()) or fit(examples))
        model = personal_data.fit_candidates(docs)
    wanted = [i for i, _ in rows if zlib.crc32(str(i).encode()) % 3]
    assert sum(r.n for r in learnt if r.y) == sum(i >= 60_000 for i in wanted)
    assert sum(r.n for r in learnt if not r.y) == sum(i < 60_000 for i in wanted)
    assert "email" in model.thresholds


def test_covered_parts_tell_which_spans_meet():
    rng = random.Random(3)
    some = lambda: (start := rng.randrange(60), start + rng.randrange(1, 9), "")
    for _ in range(2000):
        spans = [some() for _ in range(rng.randrange(8))]
        covered = personal_data.Covered(spans)
        for _ in range(5):
            new = some()
            assert covered.meets(new) == any(s < new[1] and new[0] < e for s, e, _ in spans)
            if not covered.meets(new):
                covered.add(new)
                spans.append(new)


def test_a_long_text_full_of_numbers_takes_linear_time():
    # The numbers are made up for the test.
    class Always:
        probability = staticmethod(lambda x: np.ones(len(x)))

    model = personal_data.CandidateModel(Always, {"phone": 0.5})
    text = "call 555-010-7788 or +1 555 010 7799, " * 20_000
    began = time.monotonic()
    strict = personal_data.strict_spans(text)
    assert len(strict) == len(personal_data.selected_spans(text, strict, model)) == 20_000
    assert time.monotonic() - began < 60


def test_counted_examples_teach_like_repeated_ones(spark, monkeypatch):
    monkeypatch.setattr("shopflow.llm.boosting.PART", 50)
    x = np.random.default_rng(4).integers(0, 6, (3000, 3)).astype(float)
    y = ((x[:, 0] > 2) ^ (x[:, 2] > 3)).astype(float)
    rows = Counter(zip(map(tuple, x.tolist()), y.tolist()))
    counted = spark.createDataFrame([(list(v), label, n) for (v, label), n in rows.items()], "x array<double>, y double, n long")
    assert np.array_equal(fit_counted_trees(counted).probability(x), fit_trees(x, y).probability(x))


def test_boosted_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 4))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_byte_model_probabilities_sum_to_one():
    rng = random.Random(4)
    texts = pa.array(["".join(rng.choice("abc é") for _ in range(rng.randrange(60))) for _ in range(200)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [p for p in text_likelihood._tallied([batch]) if p["kind"][0].as_py() == 1]
    counted = Counter()
    for part in parts:
        for key, n in zip(part["key"].to_pylist(), part["n"].to_pylist()):
            for order in range(text_likelihood.ORDER + 1):
                counted[order, key & ((1 << 8 * (order + 1)) - 1)] += n
    total = sum(n for (order, _), n in counted.items() if order == 0)
    for least in (1, 5):
        kept = [(o, s, n) for (o, s), n in counted.items() if n >= least]
        model = text_likelihood.build_model(*(np.array(c, t) for c, t in zip(zip(*kept), (int, np.uint64, int))), total).prepared()
        for context in ([0xFE] * 5, list(b"abcab"), list(b"zzzzz"), list("é é".encode())):
            prefix = sum(b << 8 * (i + 1) for i, b in enumerate(reversed(context[-5:])))
            chance = np.exp(model.score(np.uint64(prefix) | np.arange(256, dtype=np.uint64)))
            assert chance.sum() == pytest.approx(1, abs=1e-4)


def test_likelihoods_against_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "WORD_SHARE", 50)  # most words take the join
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["The", "the", "cat", "sat", f"w{rng.randrange(300)}"]) for _ in range(rng.randrange(40)))
             for i in range(300)}
    words = lambda t: [*t.encode().lower().split(), None]
    held = lambda i: zlib.crc32(str(i).encode()) % 10 == 0
    counts = Counter(w for i, t in texts.items() if not held(i) for w in words(t))
    total = sum(counts.values())
    found = text_likelihood.held_out_likelihoods(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    for r in found:
        own = words(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(w in counts for w in own), total)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_every_string_of_the_training_texts_counts(spark, monkeypatch):
    monkeypatch.setattr(text_likelihood, "STRING_SHARE", 300)  # most strings take the join
    monkeypatch.setattr(text_likelihood, "UNIT_STRINGS", 100)
    rng = random.Random(9)
    texts = {i: "".join(rng.choice(["the ", "cat ", "é", "sat", f"{rng.randrange(50)}"]) for _ in range(rng.randrange(30))) for i in range(200)}
    before, counted = [0xFE] * text_likelihood.ORDER, Counter()
    strings = lambda t: [(before + [*t.encode(), 0xFF])[i:i + 6] for i in range(len(t.encode()) + 1)]
    for i in range(150):
        for string in strings(texts[i]):
            counted.update((order, int.from_bytes(string[5 - order:], "big")) for order in range(6))
    model = text_likelihood.build_model(np.array([o for o, _ in counted]), np.array([s for _, s in counted], np.uint64),
                                        np.array([*counted.values()]), sum(n for (o, _), n in counted.items() if o == 0)).prepared()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for r in text_likelihood.score_texts(docs, docs.where("doc_id < 150")).collect():
        keys = np.array([int.from_bytes(s, "big") for s in strings(texts[r.doc_id])], np.uint64)
        assert r.score == pytest.approx(model.score(keys).sum() / math.log(10), rel=1e-4)


def test_tokens_equal_the_original_and_decode_exactly(spark):
    rng, model = random.Random(2), pieces.read_model()
    parts = ["a", " ", "  ", "the", "\n", "é", "日本", "aaa", "\t", "<s>", "<0x41>", "🙂", ".", "▁"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(2000)]
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = pieces.decoded(pieces.encoded(docs, model), model).collect()
    assert all(r.parity and r.token_ids == original.encode(r.text) for r in found)
    assert all(r.decoded == r.text.replace("▁", " ") for r in found)  # the marker stands for a space
    digests = pieces.encoding_digests(docs.where(~F.col("text").contains("▁")), model)
    assert digests.where("not round_trip or not parity").count() == 0
