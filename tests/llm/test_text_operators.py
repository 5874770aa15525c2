"""The text operators against brute-force versions on small made-up rows, odd ones included."""

import collections
import datetime as dt
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wattline.llm import (html_text, mixing, near_duplicates, quality, repeated_passages, segmentation,
                          text_arrays, token_counts, toxicity, url_filter, vocabulary)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeéß"), 5)) for _ in range(n))


#: Invented texts: null, empty, blank, one word, a repeated row and id, copies with edits, a very long text.
TEXTS = [(1, prose(1, 300)), (2, None), (3, ""), (4, " \t\n "), (5, "word"), (6, prose(1, 300)), (6, prose(1, 300)),
         (7, prose(1, 290) + " " + prose(9, 12)), (8, "the a of " * 40 + "\n" + "same line\n" * 3), (9, prose(2, 20000)),
         (None, prose(3, 80)), (10, prose(4, 60) + prose(1, 40)), (11, "x# $% the\nof and\nof and"), (12, "word")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s" if i is None or i % 2 else None, 0, "clash", "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, nothing):
    def brute(text):
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        count = collections.Counter(windows)
        covered = {i + j for i, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    got = [(r.doc_id, *r.quality.m[:5], r.quality.kept) for r in quality.judged(docs).collect()]
    assert [g[:6] for g in got] == [(i, *brute(t)) for i, t in TEXTS]
    assert not any(g[6] for g in got if g[1] < 50)
    assert quality.kept_documents(docs).columns == docs.columns
    assert quality.judged(nothing).count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark):
    clean = " ".join(f"the {w} of" for w in prose(5, 60).split())
    rows = spark.createDataFrame([(1, clean), (2, clean.replace(" ", "### "))], "doc_id long, text string")
    assert [r.doc_id for r in quality.kept_documents(rows).collect()] == [1]


def test_toxicity_finds_held_out_texts(spark):
    # made-up texts; "zzvile" and "zzfoul" stand for insults
    rows = [(i, prose(i, 40) + (" zzvile zzfoul" if i % 4 == 0 else "")) for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 600, 2)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    score = {r.doc_id: r.score for r in toxicity.scored(docs, model).collect()}
    assert len(score) == 602 and all(0 <= s <= 1 for s in score.values()) and score[600] == score[601]
    assert min(score[i] for i in range(0, 600, 4)) > max(score[i] for i in range(600) if i % 4)
    none = toxicity.train(docs, labels.limit(0))
    assert len({r.score for r in toxicity.scored(docs, none).collect()}) == 1


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home</ul></nav>
<div class="cookie-notice">ok?</div>%s<script>var t="</p>";</script><div id=comments><p>first!</p></div><footer>f</footer>"""


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = "<article><h1>A &amp; B</h1><p>one\n two<br>three<p>x &lt; y<!-- no --></article>"
    # the slogan has no telling tag or name, but stands on every page of its site
    rows = [(1, "http://a.org/1", PAGE % article), (2, "http://a.org/2", None), (3, None, ""), (4, "http://a.org/4", "plain < text")]
    rows += [(i, f"http://b.org/{i}", PAGE % f"<div>Our slogan</div><div><p>story {i}</p></div>") for i in range(10, 20)]
    # copies of one page aren't a template of its site
    rows += [(i, f"http://c.org/{i}", PAGE % "<div><p>told once</p></div>") for i in range(20, 28)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\n\none two three\n\nx < y", 2: "", 3: "", 4: "plain < text"} | {
        i: f"story {i}" for i in range(10, 20)} | {i: "told once" for i in range(20, 28)}


def test_templates_are_removed_from_pages_with_an_article(spark):
    rows = [(i, f"http://a.org/{i}", PAGE % f"<div>Our slogan</div><div><p>story {i}</p></div><article><p>teaser {i}</p><p>quoted by all</p>"
             "<div>Follow us</div></article>") for i in range(10)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story {i}\n\nteaser {i}\n\nquoted by all" for i in range(10)}


@pytest.mark.parametrize("wrapper", ['div class="layout has-sidebar"', 'div class="no-sidebar"', 'div class="widget"', "form"])
def test_wrappers_of_the_article_stay(wrapper):
    page = PAGE % f"<{wrapper}><article><p>A long story</p></article><aside><article>teaser</article></aside></{wrapper.split()[0]}>"
    assert [text for text, _ in html_text.parse(page)[0] if text] == ["A long story"]
    assert "plain story" in [text for text, _ in html_text.parse('<div class="layout has-sidebar"><p>plain story</p></div>')[0]]


def test_lists_of_articles_stay_and_menus_are_found_by_counting(spark):
    # made-up recipes that share steps, on a site whose menu has no telling names
    rows = [(i, f"http://a.org/{i}", PAGE % f"<div><ul><li>Start</li><li>Shop</li></ul></div><article><h1>dish {i}</h1><svg width='1'/>"
             f"<ul><li>Add salt</li><li>cook {i} minutes</li></ul><table><tr><td>serves</td><td>4</td></tr></table></article>") for i in range(10)]
    got = {r.page_id: (r.text, r.template_blocks) for r in
           html_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: t.split("\n\n") for i, (t, _) in got.items()} == {i: [f"dish {i}", "Add salt", f"cook {i} minutes", "serves", "4"] for i in range(10)}
    assert all(n >= 2 for _, n in got.values())


def test_deeply_nested_pages_take_linear_time(spark):
    page = "<div><b>x</b>" * 20_000 + "<p>end"
    blocks, subtrees = html_text.parse(page)
    assert len(blocks) == 20_001 and blocks[-1][0] == "end" and len(subtrees) == 20_001


def test_templates_equal_counting_by_hand(spark):
    # made-up pages of divs: a div is a template if five pages and a fifth of the host's pages hold it
    rng = np.random.default_rng(6)
    pages = [(i, f"h{i % 3}.org", [f"part {rng.integers(0, 12) if rng.random() < .7 else 100 + i}" for _ in range(6)]) for i in range(90)]
    rows = [(i, f"http://{h}/{i}", "<html><body>" + "".join(f"<div>{t}</div>" for t in texts)) for i, h, texts in pages]
    counts = collections.Counter((h, t) for _, h, texts in pages for t in set(texts))
    want = {i: "\n\n".join(t for t in texts if counts[h, t] < max(5, 0.2 * 30)) for i, h, texts in pages}
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_text(table).collect()} == want and any(want.values())
    assert html_text.main_text(table.limit(0)).count() == 0


def brute_passages(rows):
    ordered = sorted(rows, key=lambda r: math.inf if r[0] is None else r[0])
    seen, out = {}, []
    for i, text in ordered:
        data = (text or "").encode()
        for s in range(len(data) - 49):
            seen.setdefault(data[s:s + 50], i)
    for i, text in ordered:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 49):
            if seen[data[s:s + 50]] != i:
                gone[s:s + 50] = True
        spans = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        out.append((i, len(data), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()))
    return collections.Counter(out)


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_repeated_passages_equal_brute_force(docs, nothing, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "GROUP_RECORDS", 50)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
           for r in repeated_passages.without_repeats(docs).collect()]
    assert collections.Counter(got) == brute_passages(TEXTS)
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_shortened_texts_keep_their_own_columns(spark):
    rows = [(None, prose(i, 30), "en", f"source {i}", 0) for i in range(4)] + [(1, prose(9, 30), "de", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = repeated_passages.with_shortened_text(docs)
    assert got.columns == docs.columns
    assert collections.Counter(map(tuple, got.collect())) == collections.Counter((*r[:4], len(r[1])) for r in rows)


def test_urls_are_judged_by_the_list_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = spark.createDataFrame(
        [("bad.org", day(5), True), ("bad.org", day(10), False), ("bad.org", day(20), True), ("ok.org/spam", day(1), True),
         (None, day(1), True), ("x.org", None, True)], "entry string, changed_at timestamp, added boolean")
    captures = [("http://www.bad.org/a", 4, None), ("http://www.bad.org/a", 5, "bad.org"), ("http://www.bad.org/a", 10, None),
                ("https://BAD.org:80/?q", 25, "bad.org"), ("http://notbad.org/", 25, None), ("http://ok.org/spam/1", 2, "ok.org/spam"),
                ("http://ok.org/spammer", 2, None), (None, 3, None), ("http://bad.org", None, None), ("http://bad.org", None, None)]
    rows = spark.createDataFrame([(u, d and day(d), w, "clash") for u, d, w in captures],
                                 "url string, fetched_at timestamp, want string, entry string")
    got = url_filter.filtered(rows, changes).collect()
    assert len(got) == len(captures) and all(r.blocked_by == r.want and r.blocked == (r.want is not None) for r in got)


def test_mix_meets_targets(spark, docs, nothing):
    rows = spark.createDataFrame([(i, prose(i, 1 + i % 50), "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(3000)],
                                 "doc_id long, text string, source string")
    size, flat = mixing.text_size(F.col("text")), F.lit(1.0)
    got = mixing.mixed(rows, size, flat).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mixed(rows.repartition(5), size, flat).collect()), key=str)
    total = sum(r.size for r in got)
    by = collections.defaultdict(list)
    for r in got:
        assert r.taken in (0, r.size, 2 * r.size)
        by[r.source].append(r)
    assert math.isclose(sum(x[0].target for x in by.values()), 1.5 * total)
    for source in by.values():
        assert abs(sum(r.taken for r in source) - source[0].target) <= 50
        assert source[0].target <= 2 * source[0].source_size
    assert mixing.drawn_documents(docs).columns == docs.columns
    assert mixing.mixed(docs, size, flat).count() == len(TEXTS) and mixing.mixed(nothing, size, flat).count() == 0


def test_source_targets_equal_sharing_by_hand(spark):
    # made-up sizes; shares above a source's cap go to the others by weight until none is above
    rng = np.random.default_rng(11)
    for n in (1, 2, 5, 9):
        sizes = {name: int(rng.integers(0, 1000) ** rng.choice([1, 2])) for name in [*"zyxwvuts"[:n - 1], None]}
        order = sorted(sizes, key=lambda x: (x is None, x or ""))
        weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(order)}
        want, left, free = {}, 1.5 * sum(sizes.values()), set(order)
        while full := {s for s in free if left * weight[s] / sum(weight[o] for o in free) > 2 * sizes[s]}:
            want |= {s: 2 * sizes[s] for s in full}
            left -= sum(2 * sizes[s] for s in full)
            free -= full
        want |= {s: left * weight[s] / sum(weight[o] for o in free) for s in free}
        table = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, source_size long")
        got = {r.source: r.target for r in mixing.source_targets(table).collect()}
        assert got == pytest.approx(want, abs=1e-6)


def test_budgets_are_met_at_any_quality(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 100)
    rows = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "concat('text ', id) AS text")
    for quality in (F.lit(0.1), F.when(F.col("doc_id") % 3 == 0, 0.1).otherwise(1.0)):
        got = mixing.mixed(rows, F.lit(2).cast("long"), quality, share=0.5).agg(F.sum("taken")).first()[0]
        assert abs(got - 4000) <= 2


def test_token_counts_equal_greedy_matching(docs, nothing):
    texts = vocabulary.read_pieces().texts
    first = {t[1:] for t in texts if t and t[0] == " " and t.strip()}
    following = {t for t in texts if t and " " not in t}

    def greedy(word):
        at = next((e for e in range(len(word), 0, -1) if word[:e] in first), 0)
        count = 1
        while at < len(word):
            end = next((e for e in range(len(word), at, -1) if word[at:e] in following), None)
            count += 1 if end else len(word[at].encode())
            at = end or at + 1
        return count

    got = [(r.doc_id, r.n_words, r.n_tokens) for r in token_counts.token_counts(docs).collect()]
    assert got == [(i, len(words(t)), sum(map(greedy, words(t)))) for i, t in TEXTS]
    assert token_counts.token_counts(nothing).count() == 0
    lengths = token_counts.counter(texts, True)
    for word in ["2024", "7", "ñu", "ça", "être", "ßa", "漢字", "a漢b", "🙂", "x🙂🙂y", *words(prose(6, 500))]:
        assert lengths[word] == greedy(word)


def test_words_without_a_first_piece_count_as_the_model_splits_them(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.MODEL_FILE))
    texts = ["2024", "7", "ñ", "ç", "漢", "🙂"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_tokens, r.n_unknown) for r in token_counts.token_counts(rows).collect()}
    assert got == {i: (len(model.encode(t)), 0) for i, t in enumerate(texts)}


def test_unknown_words_of_a_vocabulary_without_bytes():
    lengths = token_counts.Counter(["ab"], ["b", "cde"], False, False)
    assert [lengths[w] for w in ("ab", "abb", "a", "b", "abc", "abcde")] == [1, 2, -1, -1, -1, 2]


def test_near_duplicates(docs, nothing):
    got = collections.defaultdict(set)
    rows = near_duplicates.near_duplicates(docs).collect()
    for r in rows:
        got[r.doc_id].add(r.class_id)
    assert len(rows) == len(TEXTS)
    assert got == {i: {{6: 1, 7: 1, 12: 5}.get(i, i)} for i, _ in TEXTS}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, {i for i, _ in TEXTS} - {6, 7, 12}))
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_no_link_is_lost_among_near_copies(spark, monkeypatch):
    # made-up copies of one text, each edited in its own places, some beyond the threshold to the original
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    rng = np.random.default_rng(4)
    base = prose(20, 150).split()
    texts = {1: base}
    for i in range(2, 200):
        parent = texts[int(rng.integers(1, i))] if i % 3 else base
        edited = list(parent)
        for at in rng.integers(0, len(base), int(rng.integers(0, 6))):
            edited[at] = f"edit{i}x{at}"
        texts[i] = edited
    texts |= {i: prose(i, 150).split() for i in range(200, 220)}
    shingles = {i: {tuple(t[j:j + 5]) for j in range(len(t) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in texts:
        for j in range(1, i):
            if len(shingles[i] & shingles[j]) >= 0.8 * len(shingles[i] | shingles[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(table).collect()}
    assert got == {i: find(i) for i in texts} and len(set(got.values())) > 21


def test_signatures_estimate_similarity():
    part = next(text_arrays.slices(pa.array([prose(1, 2000), prose(1, 1800) + " " + prose(2, 200)])))
    rows, elements = near_duplicates.shingles(part)
    a, b = set(elements[rows == 0].tolist()), set(elements[rows == 1].tolist())
    x, y = near_duplicates.signatures(rows, elements, 2)
    assert abs((x == y).mean() - len(a & b) / len(a | b)) < 0.15


def test_segmentations_restore_texts_and_differ(docs, nothing):
    pieces = vocabulary.read_pieces()
    texts = collections.defaultdict(list)
    for r in segmentation.sampled_segmentations(docs, samples=3).collect():
        texts[r.doc_id].append(r)
    for i, text in TEXTS:
        assert all(segmentation.decode(r.pieces, pieces) == (text or "") for r in texts[i])
        copies = sum(j == i for j, _ in TEXTS)
        assert len({tuple(r.pieces) for r in texts[i]}) == len(texts[i]) / copies == ({4: 2}.get(i, 3) if text else 1)
    assert segmentation.sampled_segmentations(nothing).count() == 0


def test_tables_of_segmentations_are_decoded(spark, docs):
    # made-up texts without spaces among them
    rows = [(i, t) for i, t in TEXTS if i] + [(50, "日本語の長い文章です。" * 30), (51, "漢字kanji" * 40), (52, "no" * 200), (53, "é" * 90)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = segmentation.decoded(segmentation.sampled_segmentations(table))
    assert {(r.doc_id, r.text) for r in got.collect()} == {(i, t or "") for i, t in rows}
    assert segmentation.decoded(got.limit(0)).count() == 0


def test_long_words_are_cut_only_where_no_piece_crosses():
    pieces = vocabulary.read_pieces()
    known = {t.encode() for t in pieces.texts if t}
    text = ("日本語の文章と東京都の人口についてabcの大きな" * 6).encode()
    cuts = segmentation.uncrossed(np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]), segmentation.build_trie(pieces))
    longest = max(map(len, known))
    leads = [i for i in range(1, len(text)) if text[i] & 0xC0 != 0x80]
    want = [c for c in leads if not any(text[a:b] in known for a in range(max(0, c - longest), c) for b in range(c + 1, min(len(text), a + longest) + 1))]
    assert cuts.tolist() == want and len(want) > 50


def test_segmentations_follow_their_probabilities():
    pieces = vocabulary.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.MODEL_FILE))
    ids = {t: i for i, t in enumerate(pieces.texts) if t}

    def ways(rest):
        if not rest:
            yield ()
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids:
                yield from ((ids[rest[:n]], *more) for more in ways(rest[n:]))

    weight = {w: math.exp(-segmentation.SMOOTHING * sum(math.log(i + 2) for i in w)) for w in ways(" the on")}
    n = 4000
    part = next(text_arrays.slices(pa.array(["the on"] * n)))
    keys = text_arrays.mix(np.arange(n, dtype=np.uint64))
    pairs = collections.Counter(tuple(tuple(x[0].tolist()) for x in row)
                                for row in segmentation.slice_samples(part, keys, segmentation.build_trie(pieces), 2))
    total = sum(weight.values())
    for (a, b), count in pairs.most_common(3):
        expected = weight[a] / total * weight[b] / (total - weight[a])
        assert abs(count / n - expected) < 4 * math.sqrt(expected / n)
