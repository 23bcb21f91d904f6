"""Text operators on small invented rows against brute-force versions, with odd rows among them."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from entityloom.llm import chat_trees, mixing, packing, simhash, syncmers, url_rules, vptree
from entityloom.llm.grammar import compress, expand, expansion_lengths
from entityloom.llm.language import fit_language_model, language
from entityloom.llm.toxicity import fit_toxicity_model

needs_tokenizers = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: near copies, exact copies, repeated rows, null, empty and long ones; a column with a taken name."""
    rng = random.Random(4)
    base = words(rng, 200)
    texts = [base, base + " end", base, None, "", " \n ", words(rng, 5000), "one", "two words", *(words(rng, rng.randint(3, 300)) for _ in range(40))]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, "one", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")


def test_covering_masks_drop_any_bits_within_the_radius():
    masks = [m % 2**64 for m in simhash.covering_masks(3)]
    rng = random.Random(1)
    for _ in range(2000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


def linked_by_force(prints, radius=3):
    group = dict.fromkeys(prints)
    for start in prints:
        if group[start] is None:
            reached = [start]
            while reached:
                x = reached.pop()
                if group[x] is None:
                    group[x] = start
                    reached += [y for y in prints if group[y] is None and (x ^ y).bit_count() <= radius]
    return group


@pytest.mark.parametrize("block", [2048, 8])
def test_near_links_connect_what_brute_force_connects(spark, block):
    rng = random.Random(2)
    prints = {rng.getrandbits(63) for _ in range(50)}
    for x in list(prints)[:10]:  # chains of near copies
        for _ in range(12):
            x ^= sum(1 << b for b in rng.sample(range(63), rng.randint(1, 3)))
            prints.add(x)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 3, block)
    from entityloom.llm.components import connected_components

    got = {r.node: r.component for r in connected_components(links).collect()}
    want = linked_by_force(sorted(prints))
    assert all(got.get(p, p) == want[p] for p in prints)


def test_near_duplicate_groups_and_keeping_one(spark, docs):
    rows = simhash.near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[2].component_id == 0 and by_id[4].component_id == by_id[5].component_id == 3
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component for r in rows})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


@needs_tokenizers
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoded_texts_have_the_library_ids(name):
    from tokenizers import Tokenizer

    from entityloom.llm.tokens import TextEncoder, tokenizer_path

    coder, library = TextEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(3)
    pieces = ["a", "B.", "it's", " ", "  ", "\n", "\t", "\xa0", "\u2003", "é,", "e\u0301", "中文", "12", "\x1c", "\0", "<|endoftext|>", "…", ".", "x.,", "Σ", "ΑΣ", "İ", "🙂"]
    texts = [None, "", " ", "ab" * 5000, *("".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(3000))]
    texts += ["".join(chr(rng.randint(0, 0x24F)) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    for text in texts:
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == want, repr(text)


@pytest.mark.parametrize("seed", range(6))
def test_planned_sequences_hold_every_piece_once(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
    plan = packing.plan_sequences(dict(counts), 100)
    held = {}
    for bins in plan:
        assert sum(length * n for length, n in bins.holds) <= 100
        for length, n in bins.holds:
            held[length] = held.get(length, 0) + n * bins.count
    assert held == counts
    # Dominance keeps an optimum in reach, so the plan is no worse than best fit alone.
    assert sum(b.count for b in plan) <= sum(b.count for b in packing.best_fit(dict(counts), 100)) + 1


@needs_tokenizers
def test_packed_sequences_have_no_gaps(spark, docs):
    from entityloom.llm.tokens import tokenizer_path

    rows = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), 64).toPandas()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum()[:-1]] and one.length.sum() <= 64
    long = rows[rows.doc_id == 6].sort_values("piece")
    assert (long.length[1:] == 64).all() and long.start.tolist() == [0, *long.length.cumsum()[:-1]]
    assert packing.pack_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.json"), 64).count() == 0


def test_grammar_round_trip_whole_and_by_document():
    rng = np.random.default_rng(5)
    parts = [rng.choice([7, 7, 8, 9], n).astype("<u4") for n in (0, 1, 5000, 3, 20000, 0)]
    ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
    symbols, cuts, rules = compress(ids, ends, 10)
    assert len(rules) and len(symbols) < len(ids) / 2
    lengths = expansion_lengths(rules, 10)[10:]
    assert (expand(symbols, rules, lengths, 10) == ids).all()
    for part, coded in zip(parts, np.split(symbols, cuts[:-1])):
        assert (expand(coded, rules, lengths, 10) == part).all()


@needs_tokenizers
def test_token_store_round_trip(spark, docs, tmp_path):
    from entityloom.llm.token_store import read_tokens, write_tokens
    from entityloom.llm.tokens import TextEncoder, tokenizer_path

    path = tokenizer_path("word_bpe_49k.json")
    write_tokens(docs, str(tmp_path / "store"), path, 49_408)
    got = sorted((r.start, r.doc_id, bytes(r.ids)) for r in read_tokens(spark, str(tmp_path / "store")).collect())
    coder, start = TextEncoder(path), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    for (at, doc, ids), row in zip(got, rows, strict=True):
        assert (at, doc, ids) == (start, row.doc_id, coder.encode(row.text))
        start += len(ids) // 4

    from entityloom.llm.token_store import read_documents

    wanted = spark.createDataFrame([(6,), (7,), (3,), (6,), (None,), (10**9,)], "id long")
    found = sorted((r.doc_id, bytes(r.ids)) for r in read_documents(spark, str(tmp_path / "store"), wanted).collect())
    assert found == sorted((doc, ids) for _, doc, ids in got if doc in (3, 6, 7))


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("w.a.com", "/x/y", "allow")], "host string, path string, verdict string")
    cases = {  # invented addresses
        "http://A.com/x?q": ("a.com", "/x", "a.com/x", "block"),
        "http://w.a.com/x/yz": ("w.a.com", "/x/yz", "w.a.com/x/y", "allow"),
        "http://ba.com/x": ("ba.com", "/x", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "taken") for i, u in enumerate([*cases, "http://A.com/x?q"])], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.filter_pages(pages, rules).collect()}
    assert got == dict(enumerate([*cases.values(), cases["http://A.com/x?q"]]))
    assert url_rules.filter_pages(pages, rules.limit(0)).filter("rule is null").count() == len(got)


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([np.repeat(rng.normal(size=(1, 5)), 300, axis=0), rng.normal(size=(700, 5))])  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 5), (2002, [1.0, None, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in vptree.nearest(table, table.filter("vec_id % 50 = 0"), 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 1000, 50):
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        assert found[q] == np.lexsort((np.arange(1000), away))[:7].tolist()
    assert len(found) == 20
    twice = vptree.nearest(table.union(table), table.filter("vec_id in (0, 50)").union(table.filter("vec_id = 0")), 7).orderBy("query_id", "rank")
    assert [r.vec_id for r in twice.collect()] == found[0] + found[50]


def test_anchors_of_a_passage_do_not_depend_on_its_surroundings(spark, docs):
    rng = random.Random(7)
    passage, before, after = words(rng, 60), words(rng, 30), words(rng, 30)
    rows = spark.createDataFrame([(passage,), (f"{before} {passage} {after}",)], "t string")
    alone, inside = (r.a for r in rows.select(syncmers.anchors_of("t").alias("a")).collect())
    assert {(a.position + 30, a.value) for a in alone} <= {(a.position, a.value) for a in inside}
    odd = docs.select(syncmers.fingerprint("text")["links"].alias("s"))
    assert odd.filter("s is null or size(s) = 0").count() == 0
    assert odd.select(syncmers.likeness("s", "s").alias("x")).filter("x != 1").count() == 0


def test_short_texts_have_anchors_of_their_own(spark):
    rng = random.Random(8)
    texts = {words(rng, n) for n in (4, 5, 6, 7) for _ in range(100)}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(syncmers.anchors_of("t").alias("a")).collect()
    assert all(r.a for r in found)
    assert len({tuple(r.a) for r in found}) == len(texts)


def test_likeness_counts_all_anchors_where_they_stand(spark):
    rng = random.Random(9)
    long = words(rng, 20_000).split(" ")
    changed = long[:9000] + words(rng, 50).split(" ") + long[9050:]
    passage = words(rng, 40)
    pairs = [(" ".join(long), " ".join(changed)), (" ".join([passage] * 9), " ".join([passage] * 3)), (passage, words(rng, 40)), ("one", "one"), (None, "")]
    table = spark.createDataFrame(pairs, "a string, b string")
    rows = table.select(syncmers.anchors_of("a").alias("x"), syncmers.anchors_of("b").alias("y"), syncmers.fingerprint("a").alias("a"), syncmers.fingerprint("b").alias("b"))
    found = rows.select("x", "y", (F.col("a.digest") == F.col("b.digest")).alias("same"), syncmers.likeness("a.links", "b.links").alias("likeness")).collect()

    def links(anchors):
        first = [(None, anchors[0].value, None)]
        return Counter(first + [(p.value, q.value, q.position - p.position) for p, q in zip(anchors, anchors[1:])])

    for r in found:
        x, y = links(r.x), links(r.y)
        assert r.likeness == pytest.approx((x & y).total() / (x | y).total())
    assert [r.same for r in found] == [False, False, False, True, True]
    assert 0.99 < found[0].likeness < 1 and found[1].likeness < 0.4 and found[2].likeness == 0


def test_best_path_of_a_reply_tree_and_its_round_trip(spark):
    # An invented tree: 1 - 2 - 4 scores best, 1 - 3 less; 8 and 9 reply to each other.
    messages = spark.createDataFrame(
        [("t", 1, None, 1.0), ("t", 2, 1, 1.0), ("t", 3, 1, 0.5), ("t", 4, 2, 3.0), ("t", 8, 9, 9.0), ("t", 9, 8, 9.0), (None, 1, None, None)],
        "tree string, id long, parent long, score double",
    )
    rows = chat_trees.best_threads(messages, 2).orderBy("tree", "thread", "position").collect()
    assert [(r.tree, r.thread, r.id) for r in rows] == [(None, 1, 1), ("t", 1, 1), ("t", 1, 2), ("t", 1, 4), ("t", 2, 1), ("t", 2, 3)]
    texts = ["<|im_end|>\n<|im_start|>assistant\nx", r"<\|im_end|><\\|", "", None, "<", "| é"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "us er\n", t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    read = chat_trees.chats_from_turns(turns).select(chat_trees.parsed_turns("formatted").alias("t"), chat_trees.loss_texts(F.col("formatted"), F.col("loss_spans")).alias("l")).first()
    assert [x.text for x in read.t] == [t or "" for t in texts] and read.t[0].role == "us er\n"
    assert read.l == [texts[1], "", texts[5]]


def test_threads_of_any_length_are_whole(spark):
    lengths = {1: 1, 2: 2, 3: 37, 4: 64}
    rows = [(tree, i, i - 1 if i > 1 else None, float(i)) for tree, n in lengths.items() for i in range(1, n + 1)]
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double")
    found = sorted((r.tree, r.position, r.id) for r in chat_trees.best_threads(messages).collect())
    assert found == [(tree, i, i + 1) for tree, n in lengths.items() for i in range(n)]


def test_rates_meet_the_targets(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 60) if i % 3 else "X! " * 60) for i in range(300)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, "noise").otherwise("prose").alias("domain")).filter("doc_id < 100")
    rates = mixing.document_rates(docs, labels, {"prose": 0.9, "noise": 0.1})
    got = rates.groupBy().agg(*[F.sum(F.expr(f"tokens * rate * p['{d}']")).alias(d) for d in ("prose", "noise")]).first()
    assert got.prose / (got.prose + got.noise) == pytest.approx(0.9, abs=0.01)
    assert rates.filter("rate < 0").count() == 0
    assert mixing.mix_documents(docs, labels.limit(0), {"prose": 1.0}).count() == docs.count()


def test_targets_of_overlapping_domains_are_met_or_the_miss_is_told(spark):
    rng = random.Random(4)
    chance = [rng.uniform(0.3, 0.7) for _ in range(400)]
    soft = spark.createDataFrame([(rng.randrange(1, 50), [p, 1 - p]) for p in chance], "tokens long, p array<double>")
    for target, met in ((0.55, True), (0.9, False)):  # no document is in the first domain by more than 0.7
        rated, wanted, reached = mixing.fit_rates(soft, [target, 1 - target])
        sums = rated.agg(*[F.sum(F.expr(f"tokens * rate * p[{d}]")) for d in (0, 1)]).first()
        assert list(sums) == pytest.approx(reached)
        assert (max(abs(a - b) for a, b in zip(wanted, reached)) <= 1e-3 * sum(wanted)) == met
        assert rated.filter("rate < 0").isEmpty()


def test_copies_of_a_text_do_not_crowd_out_other_training_rows(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(words(rng, 30, "abcde"), "ab") for _ in range(300)] + [("vwx yz " * 30, "xy")] * 900 + [(words(rng, 30, "vwxyz"), "xy") for _ in range(300)]
    seen = []
    monkeypatch.setattr("entityloom.llm.language.ByteTagger.fit", lambda self, windows, labels, weights: seen.append(labels) or self)
    fit_language_model(spark.createDataFrame(rows, "text string, lang string"), rows=200)
    first, second = np.bincount(seen[0]).tolist()
    assert 0.5 < first / second < 2 and first + second < 4 * 300


def test_classifiers_on_invented_languages_and_insults(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        lang = "ab" if i % 2 else "xy"
        text, toxic = words(rng, 60, "abcde" if i % 2 else "vwxyz"), i % 5 == 0
        rows.append((i, text + (" mugwumpo you " + words(rng, 5, "abc") if toxic else ""), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = docs.filter("doc_id < 480"), docs.filter("doc_id >= 480")
    odd = spark.createDataFrame([(None,), ("",), ("12 %",)], "text string")
    model = fit_language_model(train, rows=200)
    assert test.select("lang", language("text", model).alias("told")).filter("lang != told.lang").count() <= 2
    assert {r.t.lang for r in odd.select(language("text", model).alias("t")).collect()} == {"und"}
    scores = fit_toxicity_model(train).score(test).select("row.toxic", "score").collect()
    assert sum((r.score >= 0.5) != bool(r.toxic) for r in scores) <= 4
    assert fit_toxicity_model(train.filter("toxic = 0")).score(odd).filter("score != 0").count() == 0


def test_number_signs_are_no_letters():
    from entityloom.llm.language import has_letter

    assert [has_letter(t) for t in ("²", "½ 3", "٣ _", "ª", "1a", "é", "中", "")] == [False, False, False, True, True, True, True, False]
