"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rxsupply.llm import domain_scores, edit_windows, jobs, key_filter, packing, page_text, pareto_mix, repeated_bytes, rotation_codes, setsketch_dedup, span_crf
from rxsupply.llm.words import text_blocks, word_hashes

SCHEMA = "doc_id bigint, text string, source string, id string, score int"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randrange(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, repeated rows, nulls, and texts without words or with very long ones."""
    base = words(1, 200)
    near = [*base[:100], "changed", *base[101:]]
    return [
        (1, " ".join(base)), (2, " ".join(base).upper()), (3, " ".join(near)), (4, " ".join(words(2, 300))), (4, " ".join(words(2, 300))),
        (5, None), (6, ""), (7, " \n\t"), (8, "one two"), (9, "One  two"), (10, "x" * 5000), (None, " ".join(words(3, 50))), (11, " ".join(words(4, 90) + base[:120])),
    ]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[k % 2] if k % 5 else None, "clash", 1) for k, (i, t) in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(documents, texts, none):
    def shingles(text):
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets = [shingles(t) for _, t in texts]
    reach = {k: {k} for k in range(len(texts))}
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    reach[a] |= reach[b]
    want = Counter()
    for k, (i, _) in enumerate(texts):
        known = [texts[j][0] for j in reach[k] if texts[j][0] is not None]
        want[(i, len(sets[k]), min(known) if known else None)] += 1
    got = setsketch_dedup.near_duplicates(documents).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in got) == want
    assert setsketch_dedup.near_duplicates(none).count() == 0


def test_key_filter_keeps_every_wanted_key(spark):
    keys, some = (spark.range(n).select(F.xxhash64("id").alias("key")) for n in (3000, 1000))
    wanted = key_filter.may_be_in(key_filter.bit_table(F.col("key"), some))
    kept = {r.key for r in keys.where(wanted("key")).collect()}
    assert {r.key for r in some.collect()} <= kept and len(kept) < 1010
    nothing = key_filter.may_be_in(key_filter.bit_table(F.col("key"), keys.limit(0)))
    assert keys.where(nothing("key")).count() == 0


def test_sketches_estimate_similarity_and_merge():
    pool = np.random.default_rng(4).integers(1, 1 << 63, 3000, dtype=np.uint64)
    a, b = setsketch_dedup.registers(pool[:2000]), setsketch_dedup.registers(pool[1000:])
    assert (np.maximum(a, b) == setsketch_dedup.registers(pool)).all()
    size = np.array([2000.0])
    assert abs(setsketch_dedup.likely_similarity(a[None], b[None], size, size)[0] - 1 / 3) < 0.15


def test_repeated_bytes_equal_brute_force(spark, documents, texts, none):
    length = 80
    raw = [(t or "").encode() for _, t in texts]
    starts = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    want = Counter()
    for (i, _), own in zip(texts, raw, strict=True):
        gone = bytearray(len(own))
        for at in range(len(own) - length + 1):
            if starts[own[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        kept = bytes(c for c, g in zip(own, gone, strict=True) if not g)
        want[(i, len(own), sum(gone), (b"\0" + gone).count(b"\0\1"), hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(tuple(r) for r in repeated_bytes.remove_repeated(documents, length).collect()) == want
    assert repeated_bytes.remove_repeated(none, length).count() == 0


def test_edited_items_are_found(spark):
    items = [(i, " ".join(words(50 + i, 40))) for i in range(40)]
    r, rows = random.Random(9), []
    for i, text in items:
        letters = list(text)
        for _ in range(len(letters) // 25):
            letters[r.randrange(len(letters))] = r.choice("xyz")
        rows += [(i, f"{' '.join(words(900 + i, 60))} {''.join(letters)} tail"), (100 + i, " ".join(words(500 + i, 90)))]
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short")], "item_id bigint, text string")
    docs = spark.createDataFrame([*rows, (200, None), (201, "")], "doc_id bigint, text string")
    found = {x.doc_id: x.ids for x in docs.select("doc_id", edit_windows.contained_items(benchmark, F.col("text")).alias("ids")).collect()}
    assert all(not ids for i, ids in found.items() if i >= 100)
    assert sum(found[i] == [i] for i, _ in items) >= 38
    assert docs.select(F.size(edit_windows.contained_items(benchmark.limit(0), F.col("text"))).alias("n")).where("n <> 0").count() == 0


def test_short_items_are_found_as_whole_words():
    index = edit_windows.ItemIndex([(1, "Who wrote  Emma now?"), (2, "who wrote emma now?"), (3, "capital of peru"), (4, "short"), (5, "")])
    texts = ["who wrote Emma\nnow?", "So: who wrote emma now? and the capital of Peru", "the capital of perugia", "xwho wrote emma now?", None, "", "short", "capital of", "peru", "(Capital of Peru)."]
    assert index.find(pa.array(texts)).to_pylist() == [[1, 2], [1, 2, 3], *[[]] * 7, [3]]


def test_edit_distance_to_the_nearest_stretch():
    assert [edit_windows.nearest(b"abcdef", t, 3) for t in (b"xxabcdefxx", b"xxabdefxx", b"abXdXf", b"zzzz")] == [0, 1, 2, 4]


def test_mix_meets_targets(spark, none):
    r = random.Random(5)
    rows = [(i, " ".join(["w"] * r.randrange(1, 60)), r.choice(["a", "b", "c", None]), "clash", i % 3) for i in range(2000)] + [(5000, None, "a", "x", 1), (5001, "", "b", "x", 1), (5002, "w " * 900, "c", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for preference in (None, F.col("score") + 1):
        got = pareto_mix.mix(docs, preference=preference).toPandas()
        assert len(got) == len(rows) and got.copies.max() <= 2
        by = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
        assert (abs(by.taken / by.target - 1) < 0.02).all() and abs(by.target.sum() / by["size"].sum() - 1.5) < 1e-6
    assert pareto_mix.mix(none).count() == 0


def test_a_large_document_is_drawn_by_its_own_probability():
    """One document holds a third of its source and is due 0.3 times; the others can fill either way."""
    def drawn(chance, fillers, sizes=(300,)):
        rows = pd.DataFrame({"id": range(len(sizes)), "text_key": 0, "source": "a", "size": sizes, "p": 0.3, "odds": [1.0 + i for i in range(len(sizes))], "chance": chance, "wanted": 0.3 * (sum(sizes) + fillers), "fillers": float(fillers)})
        return pareto_mix._draw_large(rows).extra.tolist()

    assert [drawn(c / 10, 700) for c in range(10)] == [[1]] * 3 + [[0]] * 7
    assert drawn(0.0, 0) == [0] and drawn(0.9, 0) == [0]
    assert drawn(0.1, 9000, (100, 100, 100, 100)) == [1, 1, 0, 0] and drawn(0.9, 9000, (100, 100, 100, 100)) == [1, 0, 0, 0]


def test_packing_round_trip(documents, texts, none):
    ranks = jobs.rank_file()
    tokenizer = packing.Tokenizer(ranks)
    pieces: dict = {}
    for row in packing.pack(documents, ranks, length=64).collect():
        ids = np.frombuffer(row.input_ids, "<u2")
        assert len(ids) == 64 and row.cu_seqlens[-1] == row.n_tokens and row.position_resets[0] == 0
        for i, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            pieces.setdefault(i, []).append((offset, ids[a:b].tolist()))
    for i, text in texts:
        own = sorted(pieces[i])[:: 2 if i == 4 else 1]
        tokens = [t for _, piece in own for t in piece]
        assert tokens == [*tokenizer.encoding.encode_ordinary(text or ""), tokenizer.end]
    assert packing.pack(none, ranks).count() == 0


def test_best_fit_decreasing_equals_plain_search():
    r = random.Random(6)
    sizes = [r.randrange(1, 101) for _ in range(500)]
    rooms: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= size]
        k = min(fits, key=rooms.__getitem__) if fits else len(rooms)
        rooms[k:k + 1] = [(rooms[k] if fits else 100) - size]
    packed = packing.best_fit_decreasing(sizes, 100)
    assert sorted(100 - sum(sizes[i] for i in own) for own in packed) == sorted(rooms)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((30, 16))
    x = [(centres[i % 30] + rng.standard_normal(16) * 0.12).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, x[0], x[0]]
    rows = [(i, v, i % 2 if i != 7 else None) for i, v in enumerate([*x, *odd])]
    got = {r.id: r for r in rotation_codes.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for i, v, label in good:
        near = [j for j, w, other in good if j != i and other == label and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93]
        assert got[i].n_links == len(near) and got[i].component_id <= min([i, *near])
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in (7, 300, 301, 302, 303, 304))


def test_page_text(spark):
    menu = "<div>all prices include tax and shipping to your door today</div>"
    pages = [
        (1, "http://a.example/1", "<html><nav>x</nav><article><h1>T &amp; U</h1><p>one\n two<b>three</b><div class='ad box'>buy</div><p>end</article><footer>f</footer>"),
        (2, "http://a.example/2", f"<body>{menu}<p>only here we say this</p><script>var a='<p>';</script>"), (3, "http://a.example/3", f"<body>{menu}<p>and here that</p>"),
        (4, None, None), (5, "", ""), (6, "http://b.example/", "<article>cut off <a href='x"),
    ]
    got = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[1] == "T & U one twothree end" and got[2] == "only here we say this" and got[3] == "and here that"
    assert got[4] == got[5] == "" and got[6].startswith("cut off")


def test_copied_articles_stay_on_all_addresses(spark):
    article, menu, bare = (" ".join(words(seed, n)) for seed, n in ((70, 90), (71, 12), (72, 9)))
    own = {i: " ".join(words(80 + i, 40)) for i in range(3)}
    pages = [
        (1, "http://a.example/x", f"<p>{menu}</p><p>{article}</p>"), (2, "http://a.example/x?from=mail", f"<p>{menu}</p><p>{article}</p>"), (3, "http://a.example/print/x", f"<p>{bare}</p><p>{article}</p>"), (4, "http://a.example/print/0", f"<p>{bare}</p><p>{own[0]}</p>"),
        *((10 + i, f"http://a.example/{i}", f"<p>{menu}</p><p>{text}</p>") for i, text in own.items()),
        (20, "http://b.example/x", f"<p>{article}</p>"), (21, "http://b.example/x?a=1", f"<p>{article}</p>"),
    ]
    got = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[1] == got[2] == got[20] == got[21] == article and got[3] == f"{bare} {article}" and got[4] == f"{bare} {own[0]}"
    assert all(got[10 + i] == text for i, text in own.items())


def test_unmarked_articles_keep_the_phrases_they_share(spark):
    menu, phrase = " ".join(words(60, 12)), " ".join(words(61, 8))
    texts = {i: f"{' '.join(words(62 + i, 30))} {phrase} {' '.join(words(66 + i, 30))}" for i in range(3)}
    pages = [(i, f"http://a.example/{i}", f"<div>{menu}</div><p>{text}</p><div>{phrase} {i}</div>") for i, text in texts.items()]
    got = {r.id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"{text} {i}" for i, text in texts.items()}


def test_articles_outlast_the_names_around_them():
    pages = {
        "<main class='has-sidebar'>one two</main>": "one two",
        "<div class='site with-sidebar'><article>one two</article></div>": "one two",
        "<form id=f><nav>menu</nav><main>one <div class='ad'>buy</div>two</main></form>": "one two",
        "<main><div style='overflow:hidden'>one</div> <a href='/hidden-gems'>two</a><p hidden>three</p></main>": "one two",
        "<main>one <article class='ad'>buy</article> two<div class='cookie-banner'>yes</div></main>": "one two",
    }
    assert {html: page_text.page_parts(html)[0] for html in pages} == pages
    assert page_text.page_parts("<p>one two three</p><div id=comments><article>so true</article></div>")[:2] == (None, "one two three")


def test_base_spans_equal_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    r = random.Random(3)
    for _ in range(5000):
        text, want = "".join(r.choice("0123456789..--  +()@@ab_%é") for _ in range(r.randrange(40))), []
        for order, (kind, pattern) in enumerate(plain.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))) or (kind == "card" and 12 <= len(digits) <= 19 and span_crf.luhn(digits)) or (kind == "phone" and 9 <= len(digits) <= 15):
                    want.append((m.start(), order, m.end(), kind))
        assert span_crf.base_spans(text) == [(a, b, kind) for a, _, b, kind in sorted(want)]


def test_personal_data_keeps_base_spans(spark, none):
    # Invented numbers and addresses.
    rows = [(i, f"call +1 (555) 010-{1000 + i} or mail u{i}@ex.org") for i in range(60)] + [(90, None), (91, ""), (92, "no such thing")]
    got = {r.id: r for r in span_crf.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(got[i].n_phone == got[i].n_email == 1 and got[i].spans.count(",") == 1 for i in range(60))
    assert got[90].spans == got[91].spans == got[92].spans == "" and got[90].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert span_crf.personal_data(none).count() == 0


def test_digests_leave_room_for_every_kind(spark):
    # Invented digests, numbers and addresses.
    digests = [(i, f"file {hashlib.sha256(str(i).encode()).hexdigest()} is kept") for i in range(3000)]
    told = [(5000 + i, f"call +1 555 010 {1000 + i} now or write to u{i}@ex.org today") for i in range(20)]
    weights = span_crf.train(spark.createDataFrame([*digests, *told], "doc_id bigint, text string"))
    text = "call 1 555 010 7777 now"
    assert span_crf.all_spans(text, weights) == ([], [(5, 19, "phone")])
    assert span_crf.all_spans(digests[0][1], weights)[1] == []


def test_domain_scores_tell_domains_apart(spark):
    rows = [(i, " ".join(words(i, 80)) if i % 2 else " ".join(w.translate(str.maketrans("abcdefgh", "stuvwxyz")) for w in words(i, 80))) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.id: r.score for r in domain_scores.domain_scores(docs, docs.where("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert got[900] is None and got[901] is None
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2))


def test_domain_scores_know_words_and_characters(spark):
    # The same letters in both domains, and characters whose bytes differ only above the fifth bit.
    same = [(i, " ".join(["tea art"] * 20) if i % 2 else " ".join(["eat rat"] * 20)) for i in range(80)]
    signs = [(100 + i, "\u4e2d\u6587" * 20 if i % 2 else "\u4e0d\u6587" * 20) for i in range(80)]
    docs = spark.createDataFrame(same + signs, "doc_id bigint, text string")
    got = {r.id: r.score for r in domain_scores.domain_scores(docs, docs.where("doc_id % 2 = 1 and doc_id % 100 < 40")).collect()}
    for first in (40, 140):
        assert max(got[i] for i in range(first + 1, first + 40, 2)) < 0 < min(got[i] for i in range(first, first + 40, 2))


def test_words_of_texts():
    texts = ["Don't  stop\tsnake_case 42.", None, "", "\u4e2d\u6587 caf\u00c9\u2019s \U00020000x", " ", "a", "b"]
    column = pa.array([t and t.lower() for t in texts], pa.large_string())
    _, _, data, offsets = next(iter(text_blocks(column)))
    got = [bytes(data[a:b]).decode() for a, b in zip(*domain_scores.word_spans(data, offsets), strict=True)]
    assert got == ["don", "'", "t", "stop", "snake_case", "42", ".", "\u4e2d", "\u6587", "caf\u00e9", "\u2019", "s", "\U00020000", "x", "a", "b"]


@pytest.mark.parametrize("common", [0, 3, 200_000])
def test_losses_equal_plain_models(spark, monkeypatch, common):
    """Every word's loss, written out, with all, some and none of the words and pairs sent to the tasks."""
    monkeypatch.setattr(domain_scores, "COMMON", common)
    monkeypatch.setattr(domain_scores, "HELD", 10 if common == 3 else 1000)
    monkeypatch.setattr(domain_scores, "PART", 5)
    r = random.Random(3)
    rows = [(i, " ".join(r.choice(["tea", "art", "eat", "rat", "ear", f"w{i}"]) for _ in range(r.randrange(1, 12))), "clash") for i in range(60)]
    rows += [(7, "tea tea", "x"), (8, None, "x"), (9, " ", "x"), (None, "tea art", "x"), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    target = {i for i in range(0, 60, 3)}
    halves = {(x.doc_id, x.text): x.half for x in docs.select("doc_id", "text", domain_scores.document_key("doc_id", "text").bitwiseAND(1).alias("half")).collect()}
    chains = [(halves[i, t], i in target, ["|", *t.split(), "|"]) for i, t, _ in rows if t and t.strip()]
    vocabulary = len({w for *_, chain in chains for w in chain})

    def loss(text, half, whole):
        own = [(aim, chain) for h, aim, chain in chains if h != half]
        size = sum(len(chain) - 1 for aim, chain in own if aim)
        scale = size / sum(len(chain) - 1 for _, chain in own) if whole else 1
        ones, twos = Counter(), Counter()
        for aim, chain in own:
            if aim or whole:
                ones.update(chain[1:])
                twos.update(zip(chain, chain[1:], strict=False))
        chain, total = ["|", *text.split(), "|"], 0.0
        for a, b in zip(chain, chain[1:], strict=False):
            p = (scale * ones[b] + domain_scores.PRIOR) / (size + domain_scores.PRIOR * vocabulary)
            total -= math.log((scale * twos[a, b] + domain_scores.CONTEXT * p) / (scale * ones[a] + domain_scores.CONTEXT))
        return total / (len(chain) - 1)

    got = domain_scores.domain_scores(docs, docs.where("doc_id % 3 = 0 and doc_id < 60").select("doc_id")).collect()
    want = Counter((i, *(round(loss(t, halves[i, t], whole), 6) if t and t.strip() else None for whole in (False, True))) for i, t, _ in rows)
    assert Counter((x.id, x.target_loss and round(x.target_loss, 6), x.background_loss and round(x.background_loss, 6)) for x in got) == want


def test_domain_scores_move_rare_words_packed(spark):
    """Words are dealt by slot, many to a row; no row for each of them is joined with its count."""
    docs = spark.createDataFrame([(i, " ".join(words(i, 400))) for i in range(60)], "doc_id bigint, text string")
    scores = domain_scores.domain_scores(docs, docs.where("doc_id % 2 = 1").select("doc_id"))
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "grams#" in plan and "(gram#" not in plan
    assert scores.where("score is not null").count() == 60


def test_domain_scores_without_documents_or_target(spark, none, documents):
    assert domain_scores.domain_scores(none, none).count() == 0
    assert {x.score for x in domain_scores.domain_scores(documents, none).collect()} == {0.0, None}


def test_quality_rules_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scores = jobs.document_quality(spark, folder)
    known = scores.where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").toPandas()
    assert len(known) > 30 and (known.predicted == known.quality).mean() > 0.95


def test_texts_are_hashed_and_sequences_handed_on_in_small_parts():
    column = pa.array(["several words of one text " * 100] * 2000)
    tracemalloc.start()
    for _, _, data, offsets in text_blocks(column):
        word_hashes(data, offsets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
    pieces = [(i, 0, np.full(2048, i, np.uint16)) for i in range(1000)]
    batches = list(packing._sequences(pieces, 2048, 7))
    assert max(b.num_rows for b in batches) <= 256
    assert sorted(i for b in batches for ids in b.column("doc_ids").to_pylist() for i in ids) == list(range(1000))
