"""Conversation repair, tokenizer alignment and the shingle join against direct versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from depsight.llm import alignment, jaccard, language, pieces, pseudonyms, repair, token_counts
from depsight.session import ship_package

#: Null, empty, blank and repeated texts, repeated and null ids, and columns that operators also use.
ODD = [(1, "One two three four five six."), (2, "one two  three FOUR five six."), (3, None), (4, ""), (5, " \n\t"), (None, "no id here at all"),
       (6, "two words"), (7, "Two words"), (8, "漢字 é ▁ \x00 <|endoftext|>"), (9, "a\n  b\n \n"), (9, "a\n  b\n \n"), (10, "long " * 9_000)]


@pytest.fixture(scope="module")
def odd(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, 1, 2, "x") for i, t in ODD], "doc_id long, text string, row long, n long, node string")


def cheapest(rows):
    """(cost, least edits) of a repair by a search over all ways."""
    queue, found, best, seen = [(0, "", 0, "")], [], None, {}
    while queue:
        cost, edits, at, out = heapq.heappop(queue)
        if best is not None and cost > best:
            return best, min(found)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", out):
            best = cost
            found.append(edits)
        if seen.get((at, out), (cost, edits)) < (cost, edits):
            continue
        seen[at, out] = cost, edits
        steps = [(5, "I", 0, r) for r in "ua"] if len(out) < len(rows) + 3 else []
        if at < len(rows):
            role, fault = rows[at]
            extra = 5 * (fault == repair.CUT)
            steps.append((2, "D", 1, ""))
            if fault != repair.GONE:
                steps += [(extra, "K", 1, role), *((1 + extra, "R", 1, r) for r in "ua")]
        for price, edit, taken, role in steps:
            heapq.heappush(queue, (cost + price, edits + edit, at + taken, out + role))
    return best, min(found)


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(300):
        rows = [r for _ in range(rng.randrange(5)) for r in [(rng.choice("suax"), rng.choice([0, 0, 0, 1, 2]))] * rng.choice([1, 1, 2, 3])][:7]
        cost, edits = repair.plan([(*key, len(list(run))) for key, run in groupby(rows)])
        assert (cost, "".join(e for e, _ in edits)) == cheapest(rows)


def test_long_runs_cost_what_their_turns_cost():
    runs = [("u", 0, 1001), ("a", 2, 64), ("x", 1, 33), ("a", 0, 500)]
    cost, edits = repair.plan(runs)
    again = repair.plan([(role, fault, 1) for role, fault, length in runs for _ in range(length)])
    assert (cost, edits) == again and len(edits) >= 1598


TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes. \n"), (1, 5, "assistant", "and so on"),
         (2, None, "user", None), (2, 7, None, "What?"), (2, 8, "assistant", "No!"), (3, 1, "user", " "), (None, 2, "user", "A."), (None, 3, "assistant", "B.")]


def test_conversations_are_repaired_in_order(spark):
    ship_package(spark)
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, place string")
    plans = repair.repair_plans(turns)
    found = {r.conv_id: tuple(r[1:8]) for r in plans.collect()}
    assert found == {1: (2, 0, 1, 1, 2, 4, "KKDKD"), 2: (0, 1, 0, 0, 2, 3, "DRK"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    rows = repair.repaired_turns(turns, plans)
    lines = {}
    for r in sorted(rows.collect(), key=lambda r: r.step):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hi?", "assistant:Yes. \n"], 2: ["user:What?", "assistant:No!"], None: ["user:A.", "assistant:B."]}
    digests = {r.conv_id: r.sha256 for r in repair.conversation_digests(rows).collect()}
    assert digests == {c: hashlib.sha256("\n".join(said).encode()).hexdigest() for c, said in lines.items()}
    assert repair.repair_plans(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(f"{alignment.bytes_path()}\n{pieces.model_path()}")


def whole_groups(text, aligner):
    """Groups of a text that is tokenized as one."""
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.second.encode(text or "")
    found = [[aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]]
    if any(b"".join(line) != f" {text}".encode() for line in found):
        return []
    ends = [list(accumulate(map(len, line))) for line in found]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, e in zip(ids, line) if low < e <= high] for ids, line in zip((a, b), ends)) for low, high in zip(cuts, cuts[1:])]


def test_any_cut_into_ranges_gives_the_same_groups(aligner):
    rng = random.Random(2)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "漢字", "▁", "12", "'s", ".", "!!", "\x1c", "<|endoftext|>", "<s>", "<0x41>", "\x00", "\r\n", "🙂", "　"]
    for turn in range(800):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))).replace("▁", "▁" if turn % 4 else "x")
        want = ";".join(alignment.group_text(*g) for g in whole_groups(text, aligner))
        assert next(alignment.align([text], aligner))[3] == want
        found = [alignment.range_fragment(c, low, high, aligner) for _, c, low, high in alignment.ranges(text, rng.randrange(1, 9))]
        while len(found) > 1:  # merged in any order
            at = rng.randrange(len(found) - 1)
            found[at:at + 2] = [alignment.compose(*found[at:at + 2])]
        assert alignment.closed(found[0]) == want


@pytest.mark.parametrize("size", [7, 100_000])
def test_aligned_documents_and_their_scores(odd, aligner, size):
    docs = odd.filter("doc_id IS NULL OR doc_id < 10")
    found = alignment.pair_scores(alignment.align_documents(docs, alignment.bytes_path(), pieces.model_path(), size)).collect()
    groups = [(i, whole_groups(t, aligner)) for i, t in ODD if i != 10]
    links = [(i, Counter((a, b) for left, right in g for a in left for b in right), g) for i, g in groups]
    counts = Counter(pair for _, line, _ in links for pair in line)
    most = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    want = [(i or 0, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), ";".join(alignment.group_text(*x) for x in g), sum(line.values()),
             sum(n for (a, b), n in line.items() if counts[a, b] == most[a]), sum(n * counts[p] for p, n in line.items())) for i, line, g in links]
    assert sorted((r.doc_id or 0, r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found) == sorted(want)


def plain_shingles(text):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(found[i:i + 4]) for i in range(max(1, len(found) - 3))} if found else set()


def joined(docs, percent):
    """{row: (shingles, least id reachable)} by comparing all pairs."""
    sets = [plain_shingles(t) for _, t in docs]
    root = list(range(len(docs)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    least = {}
    for i, (doc, _) in enumerate(docs):
        least.setdefault(find(i), []).append(doc)
    return sorted((doc or 0, len(sets[i]), min((d for d in least[find(i)] if d is not None), default=None) or 0) for i, (doc, _) in enumerate(docs))


@pytest.mark.parametrize("percent", [60, 85])
def test_similar_documents_match_all_pairs(spark, odd, percent):
    rng = random.Random(percent)
    docs, bases = [], [[f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 40, 150]))] for _ in range(12)]
    shared = [f"common{i}" for i in range(30)]
    for i in range(240):
        words = list(bases[i % 12])
        for _ in range(rng.randrange(1 + len(words) // 25)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
        docs.append((i, " ".join(words + shared * (i % 3 == 0))))
    found = jaccard.similar_documents(spark.createDataFrame(docs, "doc_id long, text string"), percent=percent).collect()
    assert sorted(map(tuple, found)) == joined(docs, percent)


def test_similar_documents_take_odd_rows(odd):
    found = jaccard.similar_documents(odd).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == joined(ODD, 85)
    assert jaccard.similar_documents(odd.limit(0)).count() == 0
    assert odd.filter(F.col("doc_id").isNull()).count() == 1


def test_any_series_of_edits_keeps_the_count():
    import regex
    split, rng = regex.compile(token_counts.PATTERN).findall, random.Random(11)
    for _ in range(600):
        text = "".join(rng.choice(["word ", "a", "'s", " ", "12", "!", "\n"]) for _ in range(rng.randrange(120)))
        tree = token_counts.CountTree(text, split, lambda parts: sum(1 + len(p) // 3 for p in parts))
        for _ in range(6):
            at = rng.randrange(len(text) + 1)
            length, new = rng.choice([0, 1, 40, 200]), rng.choice(["", "", "x", " y z ", "'s"])
            length = min(length, len(text) - at)
            tree.replace(at, length, new)
            text = text[:at] + new + text[at + length:]
            assert tree.total == sum(1 + len(p) // 3 for p in split(text))


def test_copies_of_a_text_count_once_for_a_language(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAIN_ROWS", 1000)
    sizes, keep = [], language.fit
    monkeypatch.setattr(language, "fit", lambda packed, langs: sizes.append(len(langs)) or keep(packed, langs))
    docs = [(i, "the same text again", "en") for i in range(500)] + [(500, "ein anderer satz", "de"), (501, "und noch einer", "de")]
    found = language.identify_languages(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: lang for i, _, lang in docs} and sizes == [3]


def test_pseudonyms_without_a_key_agree_within_a_session(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    docs = spark.createDataFrame([(1, "mail to made.up@example.org")], "doc_id long, text string")
    try:
        first, again = (pseudonyms.pseudonymise(docs).first().text for _ in range(2))
        key = spark.conf.get(pseudonyms.KEY_SETTING)
        spark.conf.unset(pseudonyms.KEY_SETTING)
        other = pseudonyms.pseudonymise(docs).first().text
        assert first == again != other and pseudonyms.pseudonymise(docs, key).first().text == first
    finally:
        spark.conf.unset(pseudonyms.KEY_SETTING)
