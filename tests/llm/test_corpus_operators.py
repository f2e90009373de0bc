"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from depsight.llm import (chat, decontaminate, exact_dedup, language, packed_ids, pieces, pseudonyms, simhash,
                          token_counts, toxicity)
from depsight.llm.chat_template import TemplateError, compile_template
from depsight.llm.components import components
from depsight.llm.common import kept, release
from depsight.session import ship_package

#: Null, empty, blank, repeated and very long texts, a null id, and columns that operators also use.
ODD = [(1, "One two three four five six seven."), (2, "One two three four five six seven."), (3, None), (4, ""),
       (5, " \n\t "), (6, "one  two three four five six seven."), (None, "a text without an id"), (7, "word " * 60_000),
       (8, "<|endoftext|> 漢字 é́ ퟿ ␛"), (9, "One two three four five six seven."), (9, "One two three four five six seven.")]


@pytest.fixture(scope="module")
def odd(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "en", 0.5, "x", 1) for i, t in ODD],
                                 "doc_id long, text string, lang string, score double, sha string, fp int")


def test_a_worker_holds_one_cache_at_a_time():
    built = []

    def build(path):
        built.append(path)
        return [path]
    first = kept("test", "a", build)
    assert kept("test", "a", build) is first
    kept("test", "b", build)
    assert kept("test", "a", build) is not first and built == ["a", "b", "a"]
    release()
    kept("test", "a", build)
    release()
    assert len(built) == 4


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_match_a_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(5, 5)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x
    for a, b in links:
        if a != b:
            root[max(find(a), find(b))] = min(find(a), find(b))
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: find(n) for n in root}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text, words=4):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        found = found.replace(space, " ")
    found = [w for w in found.split(" ") if w]
    if not found:
        return 0
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(odd):
    for r, (_, text) in zip(odd.select(simhash.fingerprint(F.col("text")).alias("fp")).collect(), ODD):
        assert r.fp % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("segments", [2, 3, 4])
def test_all_near_fingerprints_are_linked(spark, segments):
    rng = random.Random(segments)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for _ in range(12)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    found = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 4, segments).collect()
    pairs = {(min(r), max(r)) for r in found}
    assert pairs == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) % (1 << 64)).bit_count() <= 4}


def test_near_duplicates_name_the_least_id(odd):
    found = by_id(simhash.near_duplicates(odd))
    assert {found[i]["component_id"] for i in (1, 2, 6, 9)} == {1}
    assert {found[i]["component_id"] for i in (3, 4, 5)} == {3}
    assert sorted(r["doc_id"] or 0 for r in simhash.drop_near_duplicates(odd).collect()) == [0, 1, 3, 7, 8]


def test_fuse_filter_holds_every_key_and_few_others():
    for n in (0, 1, 7, 5000):
        keys = np.random.default_rng(n).choice(1 << 60, n, replace=False).astype(np.uint64)
        made = exact_dedup.build_filter(keys)
        assert exact_dedup.may_contain(keys, *made).all()
        others = np.arange(1 << 61, (1 << 61) + 20_000, dtype=np.uint64)
        assert exact_dedup.may_contain(others, *made).mean() < 0.02 or n < 8
    with pytest.raises(ValueError):
        exact_dedup.build_filter(np.array([3, 3], dtype=np.uint64))


@pytest.mark.parametrize("snapshot", ["doc_id < 4", "doc_id % 2 = 0", "true", "false"])
def test_exact_groups_do_not_depend_on_the_snapshot(odd, snapshot):
    rows = exact_dedup.duplicate_groups(odd, F.expr(snapshot)).collect()
    strip = str.maketrans("", "", " \t\n\x0b\x0c\r")
    groups = {}
    for i, text in ODD:
        groups.setdefault((text or "").translate(strip), []).append((-len(text or ""), i is None, i or 0))
    want = sorted((i or 0, min(g)[2], len(g), (-len(text or ""), i is None, i or 0) == min(g), hashlib.sha256(key.encode()).hexdigest())
                  for i, text in ODD for key in [(text or "").translate(strip)] for g in [groups[key]])
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept, r.text_sha256) for r in rows) == want


def test_exact_duplicates_leave_one_document(odd):
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 5, 6, 7, 8]
    assert exact_dedup.drop_exact_duplicates(odd.limit(0)).count() == 0


def test_copied_and_edited_test_items_are_found(spark, odd):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    item = [rng.choice(words) for _ in range(40)]
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    fill = [[rng.choice(words) for _ in range(200)] for _ in range(5)]
    docs = spark.createDataFrame([
        (1, " ".join(fill[0] + item + fill[1])), (2, " ".join(fill[2] + edited)), (3, " ".join(fill[3])),
        (4, " ".join(fill[4] + item[:8])), (5, ", ".join(item).upper()), (6, None)], "doc_id long, text string")
    tests = spark.createDataFrame([(10, " ".join(item)), (11, "too short"), (12, None)], "item_id long, text string")
    found = by_id(decontaminate.find_leaks(docs, tests))
    assert set(found) == {1, 2, 5} and found[1]["score"] == 1.0 and 0.6 <= found[2]["score"] < 1
    assert (found[1]["first_word"], found[1]["end_word"]) == (200, 240)
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, tests).collect()} == {3, 4, 6}
    assert decontaminate.find_leaks(odd, tests.limit(0)).count() == 0


@pytest.mark.parametrize("size", [15, 20, 59])
def test_copies_with_many_replaced_words_are_found(spark, size):
    rng = random.Random(size)
    item = [f"w{rng.randrange(400)}" for _ in range(size)]
    docs = [[w if i % 5 != 4 else "changed" for i, w in enumerate(item)]]
    for _ in range(40):
        gone = rng.sample(range(size), size // 4)
        docs.append(["other"] * 30 + ["changed" if i in gone else w for i, w in enumerate(item)])
    found = decontaminate.find_leaks(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id int, text string"),
                                     spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert set(by_id(found)) == set(range(41))


@pytest.mark.parametrize("count", [6, 30])
def test_items_that_share_a_template_are_all_found(spark, count):
    rng = random.Random(count)
    frame = [f"frame{i}" for i in range(14)]
    items = [frame[:5] + [f"own{k}a", f"own{k}b"] + frame[5:10] + [f"own{k}c", f"own{k}d"] + frame[10:] + [f"own{k}e", f"own{k}f"]
             for k in range(count)]
    docs = []
    for item in items:
        gone = rng.sample(range(len(item)), 3)
        docs.append([f"fill{rng.randrange(99)}" for _ in range(50)] + ["changed" if i in gone else w for i, w in enumerate(item)])
    found = decontaminate.find_leaks(spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id int, text string"),
                                     spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string"))
    got = {(r.doc_id, r.item_id): r.score for r in found.collect()}
    want = {}
    for i, doc in enumerate(docs):
        for k, item in enumerate(items):
            score = decontaminate.align(item, doc)[0] / len(item)
            if score >= 0.6:
                want[i, k] = score
    assert got == pytest.approx(want) and all((i, i) in got for i in range(count))


def test_blocks_and_short_items_do_not_change_what_is_found(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "so this is a very short item indeed"), (2, "a very item short"), (3, "ok")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a very short item"), (2, "OK"), (3, "!"), (4, "this is a very short item in")], "item_id int, text string")
    whole = sorted(map(tuple, decontaminate.find_leaks(docs, items).select("doc_id", "item_id", "score").collect()))
    assert [r[:2] for r in whole] == [(1, 1), (1, 4), (3, 2)]
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 10)
    assert sorted(map(tuple, decontaminate.find_leaks(docs, items).select("doc_id", "item_id", "score").collect())) == whole


def test_each_task_needs_one_python_worker_to_find_test_items(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "concat('one two three four five ', id) AS text")
    found = decontaminate.find_leaks(docs, docs.selectExpr("doc_id AS item_id", "text"))
    assert found.count() == 81
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "LogicalRDD" not in plan


def test_alignment_matches_the_full_table():
    rng = random.Random(6)
    for _ in range(50):
        a, b = [[rng.choice("abcd") for _ in range(rng.randrange(1, 12))] for _ in range(2)]
        h = np.zeros((len(a) + 1, len(b) + 1))
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if x == y else -0.5), h[i - 1, j] - 0.5, h[i, j - 1] - 0.5)
        assert decontaminate.align(a, b)[0] == h.max()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_automaton_accepts_what_is_near_enough():
    rng = random.Random(8)
    terms = {"abca": 1.0, "abcab": 0.9, "bacabacab": 0.8}
    lexicon = toxicity.LexiconAutomaton(terms, {"ccc": 0.5})
    for _ in range(4000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))
        near = [w * toxicity.EDITED ** d for t, w in terms.items() for d in [distance(t, word)]
                if d <= (0 if len(t) < 4 else 1 if len(t) < 9 else 2)]
        assert lexicon.match(word) == max(near + [0.5 * word.startswith("ccc"), 0.0])


def test_misspelled_short_terms_and_first_letters_count():
    lexicon = toxicity.LexiconAutomaton({"grub": 1.0, "snarf": 1.0, "zog": 1.0}, {}, frozenset({"grab"}))  # made-up insults
    assert all(lexicon.match(w) == toxicity.EDITED for w in ("grvb", "6rub", "5narf", "narf", "xsnarf", "rub"))
    assert lexicon.match("zog") == 1.0 and lexicon.match("z0g") == lexicon.match("grab") == 0.0


def test_toxicity_is_learned_and_quotation_counts_less(spark, odd):
    rng = random.Random(9)
    plain = ["river", "stone", "green", "walk", "lamp", "paper", "cloud", "table"]
    rude = ["grumblox", "snarfwit"]  # made-up insults

    def text(*more):
        words = [rng.choice(plain) + rng.choice("abcdefgh") for _ in range(60)] + list(more)
        rng.shuffle(words)
        return " ".join(words)
    rows = [(i, text(*(rude if i % 4 == 0 else []))) for i in range(400)]
    more = [(1000, text("grumblocks")), (1001, text("snarfwitt", "grumblox")), (1002, text()), (1003, None),
            (1004, 'they said " grumblox " then ' + text())]
    docs = spark.createDataFrame(rows + more, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    found = by_id(toxicity.toxicity_scores(docs, labels, F.col("doc_id") % 3 != 1))
    assert all(found[i]["predicted"] == (i % 4 == 0) for i in range(400))
    assert found[1001]["predicted"] == 1 and found[1002]["predicted"] == found[1003]["predicted"] == 0
    assert found[1004]["score"] < found[0]["score"]
    assert {r.score for r in toxicity.toxicity_scores(odd, labels.limit(0)).collect()} == {0.0}

    # rows are judged by their texts: a null id, a repeated one and a column of the score's name change nothing
    toxic, clean = (next(t for i, t in rows if found[i].predicted == p) for p in (1, 0))
    more = spark.createDataFrame([(None, toxic, "a"), (None, clean, "b"), (1, toxic, "c"), (1, clean, "d"), (2, None, "e")],
                                 "doc_id long, text string, _toxicity string")
    left = toxicity.drop_toxic(docs.withColumn("_toxicity", F.lit("x")).unionByName(more), labels, F.col("doc_id") % 3 != 1)
    assert sorted(r._toxicity for r in left.filter("_toxicity <> 'x'").collect()) == ["b", "d", "e"]


def test_languages_are_told_apart(spark, odd):
    rng = random.Random(10)
    parts = {"xa": ["ba", "lo", "mi", "ne"], "xb": ["sch", "ung", "ver", "keit"], "xc": ["que", "oir", "eau", "ment"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang if i % 9 else None)
            for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows + [(900, "12 !?", "xa"), (901, None, "xa")], "doc_id long, text string, lang string")
    found = by_id(language.identify_languages(docs, F.col("doc_id") % 4 != 2))
    assert all(found[i]["lang_pred"] == list(parts)[i % 3] and 0 <= found[i]["score"] <= 1 for i in range(120))
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert language.identify_languages(odd).count() == len(ODD)
    assert {r.lang_pred for r in language.identify_languages(odd, F.lit(False)).collect()} == {"und"}


def test_packing_round_trips_at_any_width():
    rng = np.random.default_rng(0)
    for width in (1, 7, 16, 17, 31):
        ids = rng.integers(0, 1 << width, 1001).astype(np.uint32)
        packed = packed_ids.pack(ids, width)
        assert len(packed) == -(-1001 * width // 8)
        for start, count in ((0, 1001), (3, 17), (1000, 1), (5, 0)):
            assert (packed_ids.unpack(packed, width, start, count) == ids[start:start + count]).all()


def test_token_ids_read_back_as_the_tokenizer_gives_them(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packed_ids.tokenizer_path())
    want, start = {}, 0
    for i, text in sorted(ODD, key=lambda r: r[0] or 0):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want.setdefault(i, []).append((start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    blocks = packed_ids.read_blocks(spark, packed_ids.write_ids(odd, str(tmp_path / "ids"), packed_ids.tokenizer_path()))
    got = {}
    for r in packed_ids.documents_of(blocks).orderBy("start").collect():
        got.setdefault(r.doc_id, []).append((r.start, r.n_tokens, r.ids_crc32))
    assert got == want
    assert packed_ids.ids_between(blocks, want[1][0][0], want[1][0][1])[-1] == 1


def test_words_with_marks_encode_like_whole_texts():
    from tokenizers import Tokenizer

    path = packed_ids.tokenizer_path()
    texts = ["End. end, END!", "bİ. bİ$ İ", "e\u0301. =\u0338 '. it's. x_.", "3.5 .. a.b", "<|endoftext|>. |>.", "", None]  # made up
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    ids = [np.frombuffer(e, "<u4").tolist() for e in packed_ids.encode(texts, packed_ids._words(path))]
    assert ids == [f.ids for f in found]


def test_words_of_plain_letters_digits_and_marks_need_only_the_model():
    words = packed_ids._words(packed_ids.tokenizer_path())
    texts = ["Été (don't), o'Reilly's 3.5%\n--'s x_1 'LL", "Straße:\t555-0100, a.b@c.de"]  # made up
    want = [f.ids for f in words.tokenizer.encode_batch(texts, add_special_tokens=False)]
    words.tokenizer = None
    assert [np.frombuffer(e, "<u4").tolist() for e in packed_ids.encode(texts, words)] == want


def test_n_best_segmentations_match_all_segmentations():
    lattice = pieces.PieceLattice(pieces.model_path())

    def every(text):
        _, edges = lattice.forward(text)
        ways = {0: [(0.0, ())]}
        for end in range(1, len(text) + 1):
            ways[end] = [(s + score, ids + more) for start, more, score in edges[end] for s, ids in ways[start]]
        return sorted(ways[len(text)], key=lambda w: -w[0])
    for text in ("▁theses", "▁▁a", "▁漢x", "▁inner"):
        found, want = lattice.n_best(text, 6), every(text)[:6]
        assert [s for s, _ in found] == pytest.approx([s for s, _ in want])
        assert len({ids for _, ids in found}) == len(found)
        ids, score, loss = lattice.two_best(text)
        assert ids == found[0][1] and score == pytest.approx(found[0][0])
        assert loss == (pytest.approx(found[0][0] - found[1][0]) if len(found) > 1 else float("inf"))


def test_segmentations_do_not_depend_on_how_many_are_held(odd):
    few, many = (pieces.encode_documents(odd, pieces.model_path(), held=held) for held in (1, 1_000_000))
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))


def test_pieces_decode_to_the_text(odd):
    path = pieces.model_path()
    rows = pieces.encode_documents(odd, path, 4).withColumn("back", pieces.decode(F.col("ids"), path)).collect()
    lattice = pieces.PieceLattice(path)
    texts = sorted(((i or 0, t or "") for i, t in ODD), key=lambda r: r)
    assert sorted((r.doc_id or 0, r.back) for r in rows) == texts
    for r in rows:
        scores = [r.score] + [o.score for o in r.others]
        assert scores == sorted(scores, reverse=True)
        for other in r.others:
            ids = list(r.ids)
            for change in sorted(other.changes, key=lambda c: -c["at"]):
                ids[change["at"]:change["at"] + change["length"]] = change["ids"]
            assert lattice.model.decode(ids) == r.back


def test_edited_counts_equal_a_full_count(spark, odd):
    path = token_counts.ranks_path()
    rng, rows = random.Random(11), []
    for i in range(60):
        text = "".join(rng.choice("ab 1 \n.'s") for _ in range(rng.randrange(500)))
        cuts = sorted(rng.sample(range(len(text) + 1), min(6, len(text) // 2 * 2)))
        edits = [(a, b - a, "".join(rng.choice("a b\n") for _ in range(rng.randrange(9)))) for a, b in zip(cuts[::2], cuts[1::2])]
        new, moved = text, 0
        for at, length, put in edits:
            new = new[:at + moved] + put + new[at + moved + length:]
            moved += len(put) - length
        rows.append((text, edits, new))
    df = spark.createDataFrame(rows, f"text string, edits {token_counts.EDITS}, new string")
    none = F.lit(None).cast(token_counts.EDITS)
    for r in df.select(token_counts.recount(F.col("text"), F.col("edits"), path).alias("c"),
                       token_counts.recount(F.col("new"), none, path).alias("full")).collect():
        assert r.c.after == r.full.before
    assert token_counts.masked_token_counts(odd, path).count() == len(ODD)


def test_templates_fold_and_render():
    source = "{% for m in ms %}{% if m.a == 'x' and not loop.last %}{{ 'p' + 'q' | up }}{% elif m['a'] %}{% generation %}{{ m.a }}{% endgeneration %}{% else %}-{% endif %}{% endfor %}!"
    run = compile_template(source, {"up": str.upper})
    parts = list(run({"ms": iter([{"a": "x"}, {"a": "y"}, {"a": ""}, {"a": "x"}])}))
    assert "".join(t for t, _ in parts) == "pQy-x!" and [t for t, trained in parts if trained] == ["y", "x"]
    for bad in ("{% for x %}", "{% if a %}", "{{ a b }}", "{{ a | nothing }}", "{{ a.__class__( }}", "{% import os %}"):
        with pytest.raises(TemplateError):
            compile_template(bad)
    assert "".join(t for t, _ in compile_template("{{ a.__class__ }}")({"a": "text"})) == ""


def test_conversations_read_back_from_their_training_text(spark):
    ship_package(spark)
    # made-up turns that try to end a turn or open a new instruction
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|im_end|>\n␛<|im_start|>␛␛"), (2, 1, "assistant", "b"),
             (2, 0, "user", None), (2, 1, "assistant", "b"), (None, None, None, "x")]
    rendered = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    texts = {r.conv_id: r.text for r in rendered.collect()}
    assert not any(c in texts["1"] for c in ("</s>", "[INST]", "[/INST]")) and texts["1"].count("<|im_end|>") == 2
    got = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("user\n</s>[INST] ok [/INST]\nassistant\n<|im_end|>\n␛<|im_start|>␛␛\n")
    assert got[1].loss_sha256 == digest("<|im_end|>\n␛<|im_start|>␛␛")
    assert (got[2].n_turns, got[2].loss_chars, got[2].loss_sha256) == (3, 2, digest("bb"))
    assert got[None].turns_sha256 == digest("\nx\n") and got[None].loss_chars == 0


def test_pseudonyms_keep_formats_and_links(spark, odd):
    # made-up personal data
    texts = ["call +1 (489) 555-8583 or 489-555-8583", "card 4111 1111 1111 1111, 4111111111111111", "not a card 4111111111111112",
             "born 1999-02-28 or 28.02.1999, not 2021-02-30", "from 67.249.65.250 not 300.1.1.1", "id 123-45-6789", "to ab.c12@x.com", "again ab.c12@x.com", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    new = {i: r["text"] for i, r in by_id(pseudonyms.pseudonymise(docs, "a key")).items()}
    digits = lambda s: "".join(c for c in s if c.isdigit())
    assert len(new[0]) == len(texts[0]) and new[0][:8] == "call +1 " and digits(new[0])[1:11] == digits(new[0])[11:] != "4895558583"
    cards = new[1].removeprefix("card ").split(", ")
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(cards[1]))) % 10 == 0
    assert new[2] == texts[2] and new[3].endswith("not 2021-02-30") and new[4].endswith("not 300.1.1.1")
    iso, dotted = new[3][5:15], new[3][19:29]
    assert iso != "1999-02-28" and ".".join(reversed(iso.split("-"))) == dotted
    assert new[6].split()[1] == new[7].split()[1] != "ab.c12@x.com" and new[6].endswith("@x.com")
    assert new[8] is None and new[9] == ""
    assert pseudonyms.pseudonymise(odd).count() == len(ODD)


def test_telephone_numbers_with_any_area_code_are_replaced(spark):
    # made-up numbers
    numbers = [f"+1 ({area:03}) {exchange:03}-7713" for area in (0, 17, 199, 200, 555, 999) for exchange in (0, 55, 199, 200, 999)]
    docs = spark.createDataFrame([(i, f"call {n} now") for i, n in enumerate(numbers)], "doc_id int, text string")
    new = [r["text"][5:-4] for _, r in sorted(by_id(pseudonyms.pseudonymise(docs, "a key")).items())]
    assert len(set(new)) == len(numbers) and not set(new) & set(numbers)
    for old, made in zip(numbers, new):
        assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", made)
        assert (old[4] < "2", old[4] >= "2" > old[9]) == (made[4] < "2", made[4] >= "2" > made[9])


def test_permutation_is_one_to_one(spark):
    a, b = 17, 61
    pairs = spark.range(a * b).select(pseudonyms.permuted(
        "k", "test", (F.col("id") / b).cast("long"), F.col("id") % b, F.lit(a), F.lit(b)).alias("p")).select("p.l", "p.r").distinct()
    assert pairs.count() == a * b and pairs.filter((F.col("l") >= a) | (F.col("r") >= b)).count() == 0
