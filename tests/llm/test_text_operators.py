"""Each text operator against a plain Python version on small texts with odd rows."""

import itertools
import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodstream.llm import (components, decontamination, encoding, hashing, language_model, line_dedup, near_duplicates, packing, page_text,
                            quality_rules, repeated_passages, token_counts, toxicity)

BLANKS = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def encode(tokenizer, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids


def test_encoder_equals_library(tokenizer):
    random = np.random.default_rng(1)
    signs = list("ab \n\t\r\x0b\x1c\x85\xa0é1.'s🎉​᠎")
    texts = ["".join(random.choice(signs, 12)) for _ in range(3000)] + ["a<|endoftext|> b", " a  b\n\nc "]
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    encoder = encoding.Encoder(encoding.read_definition(tokenizer))
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == expected.ids


def test_encoder_with_full_dictionaries(tokenizer, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_PARTS", 5)
    monkeypatch.setattr(encoding, "BLOCK", 40)
    texts = [" ".join(f"word{n % k}" for n in range(9)) for k in (1, 3, 9, 2, 7, 3, 9)] + ["", "a  b"]
    found = encoding.Encoder(encoding.read_definition(tokenizer)).ids_of(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [encode(tokenizer, x) for x in texts]


def test_marks_after_a_word_cost_no_second_encoding(tokenizer, monkeypatch):
    encoder, seen = encoding.Encoder(encoding.read_definition(tokenizer)), []
    parts = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: seen.extend(texts) or parts(texts))
    text = "Some words, words. words! words\nNext. don't, don't... x7, 3.14. \u00e9t\u00e9; (a). a'd. ... :s 's; we'll?!"  # invented
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encode(tokenizer, text)
    assert sum("words" in x for x in seen) == 1


def test_texts_encoded_together_equal_library(tokenizer):
    random = np.random.default_rng(2)
    signs = list("aB   \n\t\x1c\x85\xa0\xe9\xd7\xf7\u0436\u0301\u2009\u201c\u3000\u65e5.'s7#\U0001f389")
    texts = ["".join(random.choice(signs, random.integers(0, 12))) for _ in range(20000)]  # made up
    found = encoding.Encoder(encoding.read_definition(tokenizer)).ids_of(texts)
    from tokenizers import Tokenizer
    expected = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in expected]


def test_signs_and_numbers_after_a_word_cost_no_second_encoding(tokenizer, monkeypatch):
    encoder, seen = encoding.Encoder(encoding.read_definition(tokenizer)), []
    parts = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: seen.extend(texts) or parts(texts))
    text = "Some words### words%%%, words2 words' words-\nwords) words\u2014 words  words"  # made up
    assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encode(tokenizer, text)
    assert sum(x == " words" for x in seen) == 1 and sum("words#" in x or "words%" in x or "words2" in x for x in seen) == 0


def test_long_parts_are_not_kept(tokenizer):
    encoder = encoding.Encoder(encoding.read_definition(tokenizer))
    text = "\u3042" * 500 + "\n" + "\u3044" * 500 + " short " + "x" * 500  # made up
    for _ in range(2):
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == encode(tokenizer, text)
    assert set(encoder.known) == {" short"}


def test_token_counts_and_store(spark, docs, tokenizer, tmp_path):
    store = str(tmp_path / "store")
    first = token_counts.count_tokens(docs, tokenizer, store, limit=100).collect()
    expected = [(i, len(t.encode()), len(encode(tokenizer, t))) for i, t in rows_of(docs)]
    assert sorted(map(str, first)) == sorted(str(type(first[0])(doc_id=i, n_bytes=b, n_tokens=n, over_limit=n > 100)) for i, b, n in expected)
    kept = f"{store}/{encoding.version_of(encoding.read_definition(tokenizer))}"
    distinct = len({t for _, t in rows_of(docs)})
    assert spark.read.parquet(kept).count() == distinct
    assert token_counts.count_tokens(docs, tokenizer, store).count() == len(expected)
    assert spark.read.parquet(kept).count() == distinct  # nothing was encoded again


def test_line_dedup(docs):
    texts = rows_of(docs)
    key = lambda line: lower(line.strip(BLANKS))
    found = Counter(k for _, t in texts for k in {key(x) for x in t.split("\n")} if k)
    expected = []
    for i, t in texts:
        lines = t.split("\n")
        kept = [x for x in lines if not key(x) or found[key(x)] < 3]
        expected.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    assert Counter(map(tuple, line_dedup.drop_shared_lines(docs, min_docs=3).collect())) == Counter(expected)


def test_texts_of_shared_lines_only_reach_near_duplicates(spark):
    copied = "\n".join(f"line {k} of a text with many copies" for k in range(12))
    rows = [*[(k, copied) for k in range(10)], (20, "of its own\nLINE 3 of a text with many copies"), (21, " \n")]
    table = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.shared_lines(spark, table, "")
    assert kept.columns == table.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {**{k: (copied, len(copied)) for k in range(10)}, 20: ("of its own", 10)}
    assert {r.doc_id for r in corpus_pipeline.near_copies(spark, kept, "").collect()} == {0, 20}


def test_quality_stage_with_repeated_and_missing_ids(spark):
    good = " ".join(f"Word{k}" for k in range(40)).lower() + "."
    rows = [(1, good, "en", "a", 1), (1, "bad", "en", "b", 2), (None, good, "en", "c", 3), (None, None, "en", "d", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.quality(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(r.source for r in kept.collect()) == ["a", "c"]


def test_shared_lines_with_repeated_and_missing_ids(spark):
    rows = [(None if k % 2 else 7, f"text {k}\nmenu", "en", f"s{k}", 0) for k in range(12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.shared_lines(spark, table, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, f"text {k}", "en", f"s{k}", len(f"text {k}")) for k, (i, *_) in enumerate(rows)), key=str)


def test_quality_measures_and_ablation(docs):
    rows = quality_rules.ledger(docs)
    got = {r.doc_id: r for r in rows.collect()}
    for i, t in rows_of(docs):
        words = WORD.findall(t)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars, got[i].n_dup_lines) == (
            len(words), len(covered), sum(map(len, words)), len(lines) - len(set(lines)))
        assert (got[i].failures & 1 > 0) == (len(words) < 10)
    ablation = {r.rule: r for r in quality_rules.ablation(rows).collect()}
    assert ablation["few_words"].fail == sum(r.failures & 1 for r in got.values())
    assert ablation["few_words"].only_this_rule == sum(r.failures == 1 for r in got.values())


def test_near_duplicates(docs):
    def shingles(text):
        words = lower(text).split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in rows_of(docs)}
    root = {i: i for i in sets}
    for _ in sets:
        for a in filter(None, sets):
            for b in filter(None, sets):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_of_a_much_edited_text(spark):
    """Copies with edits of their own, some just too different from all others to be linked."""
    random = np.random.default_rng(5)
    base = [f"word{k}" for k in range(150)]
    rows = []
    for k in range(150):
        words = list(base)
        for at in random.choice(150, random.integers(1, 8), replace=False):
            words[at] = f"edit{random.integers(6)}"
        rows.append((k, " ".join(words)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for _, t in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(root[:], 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    assert 3 < len(set(root)) < 100
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))


@pytest.mark.parametrize("body, text", [
    ("<p>See <a>the manual</a>, then (<a>this</a>) foo<a>bar</a>baz</p>", "See the manual, then (this) foobarbaz"),
    ("<p>one <img alt='it's'> two</p><p>it's three</p>", "one two\nit's three"),
    ('<p>go <a title=5" href=x>there</a> now</p>', "go there now"),
    ('<p>a <a title="x > y" href = \'>\'>b</a> &lt;c&gt; 1 < 2</p>', "a b <c> 1 < 2"),
])
def test_page_text_around_links_and_stray_quotes(body, text):
    assert page_text.main_text(f"<article>{body}</article>") == text


@pytest.mark.parametrize("part", ['<a b="', "<a b='x", "<!", "<a b=", "<"])
def test_page_text_of_unclosed_markup_takes_linear_time(part):
    start = time.process_time()
    assert page_text.main_text("<article><p>kept text</p>" + part * 80_000).startswith("kept text")
    assert time.process_time() - start < 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(1, 12)] + [(30, 20)], "a long, b long")
    assert dict(components.components(links).collect()) == {**{k: 1 for k in range(1, 13)}, 20: 20, 30: 20}


def test_repeated_passages(spark, docs):
    # Random words joined in random order: short passages that recur in and across documents, in changing company.
    random = np.random.default_rng(5)
    parts = ["".join(random.choice(list("abcdefgh "), n)) for n in (40, 60, 100, 101, 107, 130)]
    mixed = [(1000 + k, "".join(random.choice(parts, 12))) for k in range(60)]
    docs = docs.where("doc_id is not null").select("doc_id", "text").unionByName(spark.createDataFrame(mixed, "doc_id long, text string"))
    seen, expected = set(), {}
    for i, t in sorted(rows_of(docs)):
        data = t.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_passages.remove_repeats(docs).collect()}
    assert got == expected and sum(x[1] for x in expected.values()) > 2000


def test_neighbouring_texts_share_no_passage(spark):
    # Invented texts read in one block: a passage never runs from one text into the next.
    a, b = ("".join(np.random.default_rng(k).choice(list("abcdefgh "), 90)) for k in (1, 2))
    rows = [(1, a + b), (2, a), (3, b), (4, a), (5, b + a + b), (6, "é" + a + b), (7, ""), (8, a + b + a + b)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    expected = {1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (180, 1), 6: (180, 1), 7: (0, 0), 8: (360, 1)}
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in repeated_passages.remove_repeats(table).collect()} == expected


def test_packing_round_trip(docs, tokenizer):
    pieces = packing.pack(packing.cut_pieces(docs, tokenizer, size=64), size=64).toPandas()
    ids = {i: encode(tokenizer, t) + [2] for i, t in rows_of(docs) if i is not None}
    for r in pieces.dropna(subset="doc_id").itertuples():
        part = np.array(ids[int(r.doc_id)][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
    for _, places in pieces.sort_values("offset").groupby("sequence_id"):
        assert places["offset"].tolist() == [0, *places["length"].cumsum().tolist()[:-1]] and places["length"].sum() <= 64
    assert pieces.groupby("doc_id")["length"].sum().to_dict() == {i: len(x) for i, x in ids.items()}


def test_plan_fills_gaps_exactly():
    plan = packing.plan_sequences({60: 10, 40: 4, 20: 6, 10: 6, 30: 3}, 100)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 100
        used.update({x: n * times for x, n in Counter(lengths).items()})
    assert used == {60: 10, 40: 4, 20: 6, 10: 6, 30: 3} and sum(times for _, times in plan) == 11  # 1030 in all


def test_language_model(docs):
    docs = docs.where("doc_id is not null")
    texts = dict(rows_of(docs))
    words = {i: [*lower(t).encode().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, x in words.items() if i % 2 for w in x)
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.score(docs, language_model.train(docs.where("doc_id % 2 = 1"))).collect()}
    for i, x in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in x)
        assert (got[i].n_tokens, got[i].n_known) == (len(x), sum(w in counts for w in x))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_rare_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    # Invented texts: words of two kinds in turn, with one ending, and too many for the lookup and the first clustering.
    monkeypatch.setattr(language_model, "KNOWN_WORDS", 700)
    random = np.random.default_rng(5)
    rows = []
    for k in range(400):
        a, b = random.integers(0, 600, (2, 20))
        rows.append((k, " ".join(f"the a{x}end is b{y}end" for x, y in zip(a, b))))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.train(table)
    words = {bytes(r.word): (r.n, r.cls) for r in model.words.collect()}
    texts = [[*t.encode().split(), language_model.END] for _, t in rows]
    assert {w: n for w, (n, _) in words.items()} == Counter(w for t in texts for w in t)
    first = set(model.known["word"][:language_model.UNIT_WORDS])
    of_a, of_b = ({cls for w, (_, cls) in words.items() if w[:1] == x and w not in first} for x in (b"a", b"b"))
    assert of_a and of_b and not of_a & of_b

    pairs, classes = np.zeros((language_model.CLASSES,) * 2), [[words[w][1] for w in t] for t in texts]
    for cls in classes:
        np.add.at(pairs, ([cls[-1], *cls[:-1]], cls), 1)
    assert (language_model.class_bigrams(table, model.words, model.known) == pairs).all()
    got = {r.doc_id: r.score for r in language_model.score(table, model).collect()}
    for k, (t, cls) in enumerate(zip(texts, classes)):
        inside = model.in_class(np.array([words[w][0] for w in t]), np.array(cls))
        assert math.isclose(got[k], inside.sum() + model.steps[[cls[-1], *cls[:-1]], cls].sum(), rel_tol=1e-9)


def test_many_texts_are_read_in_bounded_blocks(monkeypatch):
    monkeypatch.setattr(hashing, "BLOCK", 50)
    rows = ["The END of it", "", " \n", "x" * 200, "é ß\x0bÄ"] * 20  # invented texts
    found = list(hashing.blocks([pd.DataFrame({"text": rows}), pd.DataFrame({"text": []})]))
    assert [x for block in found for x in block["text"]] == rows
    assert all(sum(map(len, block["text"][1:])) < 50 for block in found)
    ids, sizes = language_model.read_ids(rows)
    words = [[*x.encode().lower().split(), language_model.END] for x in rows]
    assert sizes.tolist() == [len(x) for x in words]
    assert ids.tolist() == language_model.word_ids([w for x in words for w in x]).tolist()
    assert len(set(ids.tolist())) == len({w for x in words for w in x})


def test_leaks(spark, docs):
    item = " ".join(f"q{k}" for k in range(20))
    edited = item.replace("q3 ", "").replace("q9", "changed")
    texts = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(50, f"before it {edited} and after"), (51, item.upper()), (52, item[:30])], "doc_id long, text string"))
    benchmark = spark.createDataFrame([("a", item), ("b", None), ("c", "...")], "item_id string, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_leaks(texts, benchmark).collect()} == {(50, "a", 2), (51, "a", 0)}
    assert decontamination.find_leaks(texts, benchmark.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Invented texts; "blork" words stand for insults.
    random = np.random.default_rng(2)
    rows = []
    for k in range(300):
        words = [f"w{x}" for x in random.integers(0, 400, 40)]
        if k % 3 == 0:
            words[7] = f"blork{'abcdefgh'[k % 8]}{'xyz'[k % 7 % 3]}"
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table, table, F.col("doc_id") % 5 == 0).collect()
    truth = {i: toxic for i, _, toxic in rows}
    assert len(got) == 302
    assert all(r.predicted == truth.get(r.doc_id, 0) for r in got)


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>First <b>long</b>
        paragraph of text.<br><p>Short.<div class="comments"><p>A reader's comment on this article.</p></div></article>
        <script>var x = "<p>";</script><footer>&copy; 2026</footer>"""
    assert page_text.main_text(page) == "A & B\nFirst long paragraph of text.\nShort."
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("raw", [
    "<script>for(i=0;i<n;i++){f()}</script>",
    "<script>s = '<!--'; if (a<b) f()</script>",
    "<SCRIPT><!-- write('<script>f()</script>') --></SCRIPT >",
    "<script><!--> f() </script>",
    "<style>/* a<b ' */</style>",
    "<textarea>a<b</textarea>",
    "<script src='x'/>",
])
def test_contents_of_raw_elements_are_no_markup(raw):
    page = f"<body><article><p>Text before the element.</p>{raw}<p>Text after the element.</p></article></body>"
    assert page_text.main_text(page) == "Text before the element.\nText after the element."


@pytest.mark.parametrize("seed", range(20))
def test_cut_is_minimal(seed):
    random = np.random.default_rng(seed)
    scores = random.normal(0, 1, 8).tolist()
    ties = {(a, b): float(random.random()) for a in range(8) for b in range(a) if random.random() < 0.4}

    def cost(side):
        return sum(abs(s) for s, x in zip(scores, side) if (s > 0) != bool(x)) + sum(t for (a, b), t in ties.items() if side[a] != side[b])

    best = min(cost([bits >> k & 1 for k in range(8)]) for bits in range(256))
    assert math.isclose(cost([int(x) for x in page_text.cut(scores, ties)]), best, abs_tol=1e-6)


def test_empty_tables(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    assert token_counts.count_tokens(none, tokenizer, str(tmp_path / "s")).count() == 0
    assert packing.pack(packing.cut_pieces(none, tokenizer)).count() == 0
    for operator in (line_dedup.drop_shared_lines, quality_rules.ledger, near_duplicates.near_duplicates, repeated_passages.remove_repeats):
        assert operator(none).count() == 0
    assert language_model.score(none, language_model.train(none)).count() == 0


