"""Ranked search, main texts of pages and manifests against plain versions, on small rows made up for these tests."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from carepath.llm import manifest as manifests
from carepath.llm import search
from carepath.llm.manifest import manifest, row_digest
from carepath.llm.page_layouts import made_up_page
from carepath.llm.pages import block_vectors, extract_main_text, page_blocks, page_texts, trained_labeller
from carepath.llm.search import QueryTiles, benchmark_search, ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TEXTS = {
    1: "the cat sat on the mat", 2: "The CAT!", 3: "a dog, a cat; a bird", 4: None, 5: "", 6: "... !", 7: "café 中文 the-end", 8: "a dog, a cat; a bird",
    9: " ".join(f"w{i % 977}" for i in range(40_000)) + " cat", 10: "bird " * 3000, -3: "bird",
}
QUERIES = [("q1", "cat and dog"), ("q1", "cat and dog"), (None, "bird bird the"), ("q3", None), ("q4", "Café 中文 É"), ("q5", "nothing here"), ("q6", "cat " * 70_000)]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, queries, most):
    found = {i: Counter(terms(t)) for i, t in texts.items()}
    sizes = {i: sum(c.values()) for i, c in found.items()}
    n, length, out = sum(s > 0 for s in sizes.values()), sum(sizes.values()), []
    for name, text in queries:
        scores = Counter()
        for word, times in Counter(terms(text)).items():
            holders = [i for i, c in found.items() if c[word]]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holders) + 1)))
            for i in holders:
                m = 75 + 25 * sizes[i] * n // length
                scores[i] += times * weight * (10**9 * found[i][word] // (1000 * found[i][word] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:most]
        out += [(name, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, i, "x") for i, t in TEXTS.items()], "id bigint, text string, query bigint, terms string").repartition(3)


@pytest.mark.parametrize("most", [2, 20])
def test_ranking_equals_plain_scoring(spark, texts, most):
    queries = spark.createDataFrame([(*q, 1) for q in QUERIES], "query string, text string, id int")
    assert Counter(map(tuple, ranked_documents(texts, queries, most).collect())) == plain_ranking(TEXTS, QUERIES, most)


def test_ranking_in_small_blocks_and_tiles(spark, texts, monkeypatch):
    queries = spark.createDataFrame(QUERIES, "query string, text string")
    monkeypatch.setattr(search, "BLOCK_QUERIES", 3)
    monkeypatch.setattr(search, "TILE_QUERIES", 2)
    monkeypatch.setattr(search, "TILE_TERMS", 1)
    assert Counter(map(tuple, ranked_documents(texts, queries).collect())) == plain_ranking(TEXTS, QUERIES, 20)
    assert ranked_documents(texts.where("id = 0"), queries).count() == ranked_documents(texts, queries.where("query = ''")).count() == 0


def test_tiles_stay_exact_beyond_float_range():
    # one query with so many repeats of heavy terms that a single float64 sum would round
    counts, weights = np.array([3_000_001, 2_999_999, 1]), np.array([40_000, 39_999, 1])
    tiles = QueryTiles(1, 3, np.arange(3), counts, weights)
    impact = weights * np.array([999_999, 999_997, 999_983])
    got = tiles.scores(1, np.zeros(3, np.int64), np.arange(3), impact)
    assert int(got[0, 0]) == sum(int(c) * int(i) for c, i in zip(counts, impact, strict=True)) > 2**53


def test_search_of_the_benchmark_table(spark, data_root):
    found = benchmark_search(spark, f"{data_root}/odd")
    assert found.dtypes[1:] == [("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{data_root}/odd/{t}.parquet").select(*c).collect()]
                   for t, c in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    assert Counter(map(tuple, found.collect())) == plain_ranking(dict(docs), items, 20)


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The top of a tree and, for each node, what lies left and right of its way there."""
    ways, places, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(places):
            first = at - at % 16
            ways[i].append(("".join(level[first:at]), "".join(level[at + 1 : first + 16])))
            places[i] = at // 16
        level = [h("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], ways


def plain_manifest(rows):
    """``rows`` of (id, source, leaf, claimed), ids different."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(r for r in rows if r[1] == s) if s is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for s in sources]
    trees = [plain_tree([r[2] for r in g]) for g in groups]
    root, ways = plain_tree([top for top, _ in trees])
    out = {}
    for group, (top, inner), outer in zip(groups, trees, ways, strict=True):
        for (id_, _, leaf, claimed), way in zip(group, inner, strict=True):
            up = claimed
            for left, right in way + outer:
                up = h(left + up + right)
            out[id_] = (id_, leaf, top, root, h("".join(a + b for a, b in way + outer)), up, up == root)
    return out


def test_manifest_equals_a_plain_tree(spark):
    sizes = {"one": 1, "sixteen": 16, "seventeen": 17, None: 40, "hot": 700, "": 3, "é": 2} | {f"s{i}": 1 for i in range(14)}
    ids = iter(range(-500, 10**6, 37))
    rows = [(i * (10**12 if k % 5 == 0 else 1), s, h(f"{i}"), h(f"{i}") if k % 3 else h("other")) for s, n in sizes.items() for k, i in zip(range(n), ids)]
    frame = spark.createDataFrame([(*r, 0, "x") for r in rows], "id bigint, source string, leaf string, claimed string, pos int, grp string")
    assert {r.id: tuple(r) for r in manifest(frame).collect()} == plain_manifest(rows)
    assert manifest(frame.where("id = 1")).count() == 0


def test_manifest_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", h("1"), h("1"))] * 3 + [(2, "a", h("2"), h("2")), (None, "a", h("0"), h("0")), (None, None, h("0"), h("0"))]
    found = manifest(spark.createDataFrame(rows, "id bigint, source string, leaf string, claimed string")).collect()
    assert Counter((r.id, r.verified) for r in found) == {(1, True): 1, (2, True): 1, (None, False): 2}
    assert {r.root for r in found if r.id} == {h(h("1") + h("2"))}
    single = manifest(spark.createDataFrame(rows[:1], "id bigint, source string, leaf string, claimed string")).first()
    assert (single.subroot, single.root, single.proof, single.verified) == (h("1"), h("1"), h(""), True)


def test_manifest_of_the_documents_table(spark, data_root):
    from pyspark.sql import functions as F

    found = manifests.document_manifest(spark, f"{data_root}/odd")
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    small = lambda t: t and re.sub("[A-Z]", lambda m: m[0].lower(), t)
    import zlib

    rows = []
    for r in docs:
        digest = lambda text: h("".join(map(field, (r.doc_id, r.source, r.lang, r.n_chars, text))))
        rows.append((r.doc_id, r.source, digest(r.text), digest(small(r.text)) if zlib.crc32(str(r.doc_id).encode()) % 5 == 0 else digest(r.text)))
    assert {r.doc_id: tuple(r) for r in found.collect()} == plain_manifest(rows)
    assert spark.range(1).select(row_digest(F.lit("é"), F.lit(None).cast("int"))).first()[0] == h("2:é-")


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>
<div class="ad">Buy now and save.</div><article><h1>A  title &amp; more</h1><p><b>First words,<br>second line.<p>Third&#33; &lt;b&gt;</p><script>var x="</p>";</script><!-- hidden --></article>
<section class="comments"><h3>Comments</h3><p>Nice words, I liked them.</p></section><footer>&copy; 2024 someone</footer></body></html>"""


def test_blocks_of_a_page():
    texts = [text for text, _, _ in page_blocks(PAGE)]
    assert texts == ["Home", "News", "Buy now and save.", "A title & more", "First words, second line.", "Third! <b>", "Comments", "Nice words, I liked them.", "© 2024 someone"]
    assert page_blocks("") == [] and [b[0] for b in page_blocks("a < b <p>c<!-- d")] == ["a < b", "c"]
    assert len(page_blocks("<div><b>x" * 5000)) == 5000


def test_labeller_knows_pages_it_has_not_seen():
    labeller, right, total = trained_labeller(500), 0, 0
    for seed in range(10**6, 10**6 + 200):
        html, labels = made_up_page(seed)
        if labels:
            found = labeller.scores(block_vectors(page_blocks(html)), np.array([len(labels)])) > 0
            right, total = right + int((found == np.array(labels)).sum()), total + len(labels)
    assert right / total > 0.98


def test_slopes_of_the_network_match_differences():
    labeller = trained_labeller(40)
    labeller.weights = [w.astype(np.float64) for w in labeller.weights]
    pages = [made_up_page(s) for s in (3, 4, 5)]
    vectors = np.concatenate([block_vectors(page_blocks(p)) for p, _ in pages]).astype(np.float64)
    lengths, labels = np.array([len(x) for _, x in pages]), np.concatenate([x for _, x in pages]).astype(float)

    def loss():
        s = labeller.scores(vectors, lengths).astype(np.float64)
        return np.mean(np.logaddexp(0, s) - labels * s)

    for w, d in zip(labeller.weights, labeller.slopes(vectors, lengths, labels), strict=True):
        at = np.unravel_index(np.argmax(np.abs(d)), d.shape)
        before, step = w[at], 1e-2
        w[at] = before + step
        up = loss()
        w[at] = before - step
        down = loss()
        w[at] = before
        assert (up - down) / (2 * step) == pytest.approx(d[at], rel=0.05, abs=1e-5)


def test_main_texts_of_odd_pages(spark, data_root):
    rows = [(1, PAGE), (1, PAGE), (2, None), (3, ""), (4, "<nav>Home</nav>"), (None, PAGE)]
    frame = spark.createDataFrame([(*r, "old", 1) for r in rows], "page_id bigint, html string, text string, labeller int")
    found = extract_main_text(frame)
    assert found.columns == ["page_id", "labeller", "text"]
    main = "A title & more\n\nFirst words, second line.\n\nThird! <b>"
    assert Counter((r.page_id, r.text) for r in found.collect()) == {(1, main): 2, (2, ""): 1, (3, ""): 1, (4, ""): 1, (None, main): 1}
    assert extract_main_text(frame.where("page_id = 9")).count() == 0
    table = page_texts(spark, f"{data_root}/odd").collect()
    assert all(r.n_chars == len(r.text) for r in table) and table[0].asDict().keys() == {"page_id", "url", "text", "n_chars"}
