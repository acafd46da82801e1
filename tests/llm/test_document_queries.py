"""Whole results of queries on tables, against plain Python versions. All texts are made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from carepath.llm.bpe import round_trip
from carepath.llm.contamination import benchmark_overlap
from carepath.llm.language import PROFILE, document_languages
from carepath.llm.lines import remove_repeated_lines
from carepath.llm.quality import document_quality

PICK = random.Random(7)
SYLLABLES = {"en": "the and ing ther wa of is en at", "de": "der und ich sch ein gen zu ber ei", None: "ka lo mi"}
PASSAGE = " ".join(f"fact{i}" for i in range(40))


def prose(lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(PICK.choices(parts, k=PICK.randint(1, 3))) for _ in range(n))


DOCUMENTS = {i: (lang, prose(lang, PICK.randint(1, 120))) for i, lang in enumerate(("en", "de", None) * 12, start=1)}
DOCUMENTS |= {
    50: ("en", None), 51: ("en", ""), 52: (None, "12 34 -- !"), 53: ("en", "same line here\nsame line here\nSame line here\n \n \n" + prose("en", 30)),
    54: ("en", "a b c d e " * 9 + "#* <x> | $5 %"), 55: ("de", PASSAGE.upper()), 56: ("en", prose("en", 30) + ", " + PASSAGE[:120] + " " + prose("en", 500)),
    57: ("en", f"{prose('en', 5)} {PASSAGE[9:100]}; tiny item, {PASSAGE[150:]}"), 58: ("de", "Größe naïve 中文 <|endoftext|> tiny Item"),
}
ITEMS = {9: PASSAGE, 10: PASSAGE + " and more", 11: "tiny item", 12: None, 13: "?!", 14: " ".join(PASSAGE.split()[5:18])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, "web", lang, None if text is None else len(text), text) for i, (lang, text) in DOCUMENTS.items()]
    spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == DOCUMENTS.keys()
    return found


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_benchmark_overlap_equals_a_search(spark, folder):
    def terms(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    found = rows_by_id(benchmark_overlap(spark, folder))
    for i, (_, text) in DOCUMENTS.items():
        own, hit, items = terms(text), set(), set()
        for item, passage in ITEMS.items():
            theirs = terms(passage)
            n = min(13, len(theirs))
            windows = {tuple(theirs[k:k + n]) for k in range(len(theirs) - n + 1)} if n else set()
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    items.add(str(item))
        want = (i, len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(own))
        assert tuple(found[i][c] for c in ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")) == want


def test_languages_equal_plain_distances(spark, folder):
    def ranked(texts):
        count = Counter()
        for text in texts:
            codes = [ord(c) if c.isalpha() else 1 for c in f" {text.lower()} "]
            codes = [c for k, c in enumerate(codes) if c != 1 or k == 0 or codes[k - 1] != 1]
            if len(codes) > 1:
                count.update((c,) for c in codes if c != 1)
                count.update(zip(codes, codes[1:], strict=False))
                count.update(g for g in zip(codes, codes[1:], codes[2:], strict=False) if g[1] != 1)
        value = lambda g: sum(c << 21 * k for k, c in enumerate(reversed(g)))
        return [g for g, _ in sorted(count.items(), key=lambda x: (-x[1], value(x[0])))][:PROFILE]

    held_out = {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in DOCUMENTS}
    profiles = {lang: {g: place for place, g in enumerate(ranked(
        [t for i, (x, t) in DOCUMENTS.items() if x == lang and t and not held_out[i]]))} for lang in ("de", "en")}
    found = rows_by_id(document_languages(spark, folder))
    for i, (lang, text) in DOCUMENTS.items():
        grams = ranked([text or ""])
        assert found[i].held_out == held_out[i]
        if not grams:
            assert (found[i].lang_pred, found[i].score) == ("und", 0)
            continue
        far = {x: sum(abs(p[g] - k) if g in p else PROFILE for k, g in enumerate(grams)) / len(grams) for x, p in profiles.items()}
        nearest = min(far, key=far.get)
        assert found[i].lang_pred == nearest and found[i].score == pytest.approx(1 - far[nearest] / PROFILE)


def test_quality_counts_equal_plain_counts(spark, folder):
    found = rows_by_id(document_quality(spark, folder))
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text)
    for i, (_, text) in DOCUMENTS.items():
        text = text or ""
        own, lines = split(text), text.split("\n")
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(bool(split(x)) and x in lines[:k] for k, x in enumerate(lines)), len(repeated), failed)
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == want
        assert not (failed and row.kept)


def test_round_trip_digests_equal_the_library(spark, folder):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    library, found = Tokenizer.from_file(path), rows_by_id(round_trip(spark, folder, path))
    for i, (_, text) in DOCUMENTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want = (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
        assert (found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256) == want


def test_removed_lines_equal_pairwise_comparison(spark):
    def near(a, b):
        if a == b:
            return bool(a)
        if min(len(a), len(b)) < 6 or abs(len(a) - len(b)) > 1:
            return False
        k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return a[k + (len(a) >= len(b)):] == b[k + (len(b) >= len(a)):]

    texts = {i: "\n".join(" ".join(PICK.choices(("red", "Red", "blue", "green"), k=PICK.randint(0, 11))) for _ in range(40)) for i in range(1, 7)}
    seen, want = [], {}
    for i, text in texts.items():
        kept = []
        for line in text.split("\n"):
            own = line.lower().split()
            if not any(near(own, x) for x in seen):
                kept.append(line)
            seen.append(own)
        want[i] = "\n".join(kept)
    found = remove_repeated_lines(spark.createDataFrame(list(texts.items()), "id bigint, text string").repartition(3)).collect()
    assert {r.id: r.text for r in found} == want
    assert 0 < sum(r.n_removed for r in found) < 240
