"""Packing, the filter audit and phrase mining against brute-force versions on small made-up rows."""

import collections
import itertools
import os
import re

import numpy as np
import pytest

from wattline.llm import filter_audit, packing, phrases

SCHEMA = "doc_id long, text string, lang string, source string, size string, part string, n long"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéßA"), rng.integers(1, 4))) for _ in range(n))


#: Made-up texts: null, empty, blank, copies, repeated ids, a very long text, odd white space, no white space.
TEXTS = [(1, prose(1, 300)), (2, None), (3, ""), (4, " \t\n "), (5, "word"), (6, prose(1, 300)), (6, prose(1, 300)),
         (7, "Word word\x0bwörd x é\n\rÉ # done."), (8, "a b " * 150), (9, prose(2, 9000)), (None, prose(1, 300)),
         (None, "Don't <|endoftext|> l'été. Été, Σίσυφοσ; İx?! x². a.b, ,. <|ENDOFTEXT|>. <|endoftext|>. e\u0301. Word's"), (10, prose(3, 250) + " $"), (11, "x" * 700 + " " + "x" * 700 + " " + "x" * 699 + "y"),
         (12, "WORD " * 260), (13, "word"), (14, "日本語" * 50)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, (None, "en", "fr")[n % 3], "s", "clash", "clash", 0) for n, (i, t) in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_keeps_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    whole = collections.Counter((i, np.array([*model.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in TEXTS)
    for capacity in (64, 4096):
        rows = packing.packed(docs.coalesce(1), capacity=capacity).collect()
        sequences = collections.defaultdict(list)
        for r in rows:
            assert len(r.ids) == 4 * r.length > 0
            sequences[r.sequence_id].append((r.offset, r.length))
        for pieces in sequences.values():
            ends = list(itertools.accumulate((length for _, length in sorted(pieces)), initial=0))
            assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
            assert ends[-1] <= capacity and ends[-1] & (ends[-1] - 1) == 0  # full, or a power of two
        # pieces of equal ids and lengths are interchangeable, so compare texts put together in order
        texts = collections.defaultdict(lambda: collections.defaultdict(list))
        for r in rows:
            texts[r.doc_id, r.doc_tokens][r.start].append(bytes(r.ids))
        for (i, length), starts in texts.items():
            same = [ids for (j, ids), n in whole.items() for _ in range(n) if j == i and len(ids) == 4 * length]
            assert sum(len(ids) for pieces in starts.values() for ids in pieces) == sum(map(len, same))
            if len(same) == 1:
                assert b"".join(starts[s][0] for s in sorted(starts)) == same[0]
        assert {(i, len(ids) // 4) for i, ids in whole} == set(texts)
    assert packing.packed(nothing).count() == 0


def test_differencing_balances_and_few_documents_are_cut():
    rng = np.random.default_rng(5)
    lengths = [int(x) + 1 for x in rng.lognormal(5.5, 1, 2000)]
    loads = np.bincount(packing.divide(lengths, 40), lengths)
    assert loads.max() - loads.min() <= 2
    sequences = packing.sequences_of(lengths)
    pieces = collections.Counter(p.doc for s in sequences for p in s)
    assert sum(p.length for s in sequences for p in s) == sum(lengths)
    assert sum(pieces[d] > 1 for d, length in enumerate(lengths) if length <= 4096) <= 60
    assert packing.sequences_of([]) == [] and len(packing.sequences_of([4096])) == 1


def audit_by_hand(rows, labels):
    """The audit one order, document and filter at a time."""
    good = {i for i, q, _ in labels if q == 1 and i}
    toxic = {i for i, _, t in labels if t == 1 and i}
    last = float("inf")
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", last), last if i is None else i)
    fails = []
    for i, text, lang in rows:
        text, w = text or "", words(text)
        bad = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
               "D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < (last if i is None else i)}
        fails.append((lang or "", {k for k, v in bad.items() if v}, i in good, i in toxic))
    result = {}
    for part in {f[0] for f in fails}:
        for order in itertools.permutations("ABCDE"):
            left, gone = [f for f in fails if f[0] == part], []
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                result[part, "".join(order), step] = [
                    len(left), len(removed), sum(letter in f[1] for f in gone), sum(f[0] == part and f[1] == {letter} for f in fails),
                    sum(f[2] for f in removed), sum(f[3] for f in removed)]
                gone += removed
    shapley = collections.Counter()
    for (part, order, step), v in result.items():
        shapley[part, order[step - 1]] += v[1]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_filter_audit_equals_every_order_by_hand(spark, docs, nothing):
    labels = [(1, 1, 0), (1, None, 1), (6, 1, 0), (9, 1, 1), (None, 1, 1), (12, 0, 1), (99, 1, 1), (5, 1, None)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    letters = "ABCDE"
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.interactions(filter_audit.failures(docs, table), letters).collect()}
    assert got == audit_by_hand([(r.doc_id, r.text, r.lang) for r in docs.collect()], labels)
    assert filter_audit.interactions(filter_audit.failures(nothing, table), letters).count() == 0
    assert len(filter_audit.interactions(filter_audit.failures(docs, table.limit(0)), letters).head(1)) == 1


def test_transducer_figures(docs):
    for r in filter_audit.measured(docs).collect():
        texts = [t or "" for i, t in TEXTS if i == r.doc_id]
        assert tuple(r[2:7]) in [(len(words(t)), len(set(words(t))), len(re.findall("[A-Z]", t)), len(t), len(re.findall(r"[#$%&*|]", t)))
                                 for t in texts]


def phrases_by_hand(rows, least, reported):
    count, n = collections.Counter(), collections.Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            count.update((lang, tuple(w[i:i + size])) for size in (1, 2, 3) for i in range(len(w) - size + 1))
    found = {k: v for k, v in count.items() if len(k[1]) > 1 and v >= least}
    longer = [(lang, p[i:i + 2], v) for (lang, p), v in found.items() if len(p) == 3 for i in (0, 1)]
    held = {(lang, p) for lang, p, v in longer if 100 * v >= 50 * count[lang, p]}
    result = collections.defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in held:
            cuts = [(10**6 * a * a // (count[lang, p[:k]] * count[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            result[lang].append((-score, -a, " ".join(p).encode(), count[lang, p[:k]], count[lang, p[k:]]))
    return [(lang, rank, p.decode(), -a, left, right, n[lang], -score) for lang, found in result.items()
            for rank, (score, a, p, left, right) in enumerate(sorted(found)[:reported], 1)]


def test_collocations_equal_counting_by_hand(spark, docs, nothing):
    # made-up texts of few words, so that phrases recur; stops, odd white space and copies among them
    rng = np.random.default_rng(8)
    vocabulary = ["the", "The", "café", "of", "ÉTÉ", "x-ray", "new", "york", "a", "\t", ".", "!", "\n", "\x0b", "日本"]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 120))), (None, "en", "fr", "und")[i % 4]) for i in range(60)]
    rows += [(100 + i, rows[5][1] + " new york" * 5, "en") for i in range(20)] + [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    for least, reported in ((10, 2000), (2, 15)):
        got = sorted(tuple(r) for r in phrases.collocations(table, least=least, reported=reported).collect())
        assert got == sorted(phrases_by_hand(rows, least, reported)) and len(got) > 20
    assert phrases.collocations(nothing).count() == 0


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    # made-up counts
    a, left, right = 4_000_000_007, 4_100_000_011, 5_000_000_029
    table = spark.createDataFrame([("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "", 0, 10**13)],
                                  "lang string, phrase string, words int, a long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: table)
    assert [tuple(r) for r in phrases.collocations(table).collect()] == [
        ("en", 1, "x y", a, left, right, 10**13, 10**6 * a * a // (left * right))]
