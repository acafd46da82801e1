"""The corpus operators against plain versions, on small rows made up for these tests."""

import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepath.llm.bpe import decode, encode, encode_and_decode
from carepath.llm.chats import perspectives
from carepath.llm.contamination import contamination
from carepath.llm.language import identify_languages
from carepath.llm.language_model import score_texts
from carepath.llm.lines import remove_repeated_lines
from carepath.llm.near_duplicates import near_duplicate_groups
from carepath.llm.quality import quality_report
from carepath.llm.repeats import remove_repeats
from carepath.llm.token_counts import token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PROSE = " ".join(f"word{i * 7919 % 613} and the" for i in range(80))
LONG = " ".join(f"item{i * 104729 % 99991}" for i in range(60_000))
TEXTS = {
    1: PROSE, 2: PROSE, 3: PROSE.replace("word0 ", "other "), 4: None, 5: "", 6: " \n\t ", 7: "one two", 8: "ONE two",
    9: PROSE + "\n" + PROSE, 10: LONG, 11: "naïve 中文 \x00 <|endoftext|> café's 😀", 12: "x" * 3000, 13: PROSE[:500] + "\n" + LONG[:900],
}


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def rows(spark):
    # further columns, some with names that the operators use themselves
    return spark.createDataFrame([(i, t, "en", i, True) for i, t in TEXTS.items()], "id bigint, text string, lang string, n bigint, kept boolean").repartition(3)


@pytest.fixture(scope="module")
def nothing(rows):
    return rows.where("id < 0")


def by_id(frame):
    return {r.id: r for r in frame.collect()}


def pairwise_groups(texts):
    """Each text's number of shingles and group, found by comparing all pairs."""
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_match_pairwise_comparison(rows, nothing):
    found = by_id(near_duplicate_groups(rows))
    assert {i: (r.n_shingles, r.component) for i, r in found.items()} == pairwise_groups(TEXTS)
    assert near_duplicate_groups(nothing).count() == 0


def test_near_copies_that_their_first_text_does_not_link(spark):
    # made-up texts that share one base and differ in a few words each, so that many pairs lie around the limit
    base = PROSE.split()
    texts = {i: " ".join(f"edit{i}" if (k * 31 + i * 17) % 97 < i % 5 else w for k, w in enumerate(base)) for i in range(1, 60)}
    texts[0] = " ".join("first" if k % 21 == 0 else w for k, w in enumerate(base))
    expected = pairwise_groups(texts)
    assert len({group for _, group in expected.values()}) > 1
    found = by_id(near_duplicate_groups(spark.createDataFrame(list(texts.items()), "id bigint, text string")))
    assert {i: (r.n_shingles, r.component) for i, r in found.items()} == expected


def test_contamination_matches_a_search(spark, rows, nothing):
    passage = " ".join(PROSE.split()[30:50])
    items = spark.createDataFrame([("a", passage), ("b", "one two"), ("c", None), ("d", "...")], "item string, text string")
    found = by_id(contamination(rows, items))
    assert found[1].n_hit >= 20 and found[1]["items"] == ["a"] and found[1].contaminated
    assert found[7].n_hit == found[8].n_hit == 2 and found[7]["items"] == ["b"]
    assert [found[i].n_words for i in (4, 5, 6)] == [0, 0, 0] and not found[10].contaminated
    assert contamination(nothing, items).count() == 0
    assert not any(r.contaminated for r in contamination(rows, items.where("item = 'none'")).collect())


def test_tokens_match_the_library_and_decode_exactly(rows, nothing):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    found = by_id(decode(encode(rows, VOCABULARY), VOCABULARY))
    counts = by_id(token_counts(rows, VOCABULARY, limit=100))
    for i, text in TEXTS.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i].tokens == ids and found[i].text == (text or "")
        assert (counts[i].n_tokens, counts[i].over_limit, counts[i].n_bytes) == (len(ids), len(ids) > 100, len((text or "").encode()))
    assert encode(nothing, VOCABULARY).count() == token_counts(nothing, VOCABULARY).count() == 0


def test_lines_keep_the_earliest_of_those_a_word_apart(spark, nothing):
    a = "the quick brown fox jumps over it"
    texts = [a, f"start\n{a.upper()}\nend", a.replace("fox", "cat"), a + " all", "the quick brown", "the quick brown", None, "", a.replace("the quick", "one slow")]
    frame = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    found = by_id(remove_repeated_lines(frame))
    assert [found[i].text for i in range(9)] == [a, "start\nend", "", "", "the quick brown", "", None, "", texts[8]]
    assert [found[i].n_removed for i in range(6)] == [0, 1, 1, 1, 0, 1] and found[6].n_lines == 0
    assert remove_repeated_lines(nothing).count() == 0


def test_short_lines_go_if_they_are_equal(spark):
    texts = ["All rights reserved.\n\nMenu", "first\n\nall  rights reserved.\nmenu", "All rights waived.\nMenu\nMenu"]
    found = by_id(remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")))
    assert [found[i].text for i in range(3)] == [texts[0], "first\n", "All rights waived."]


def test_repeated_strings_match_a_search(rows, nothing):
    data = {i: (t or "").encode()[:20_000] for i, t in TEXTS.items()}
    places = defaultdict(list)
    for i, text in data.items():
        for k in range(len(text) - 399):
            places[text[k : k + 400]].append((i, k))
    gone = {i: bytearray(len(text)) for i, text in data.items()}
    for found in places.values():
        for i, k in found if len(found) > 1 else ():
            gone[i][k : k + 400] = b"\1" * 400
    found = by_id(remove_repeats(rows.withColumn("text", F.expr("left(text, 20000)"))))
    for i, text in data.items():
        assert found[i].kept == bytes(b for b, out in zip(text, gone[i], strict=True) if not out), i
    assert remove_repeats(nothing).count() == 0


def test_quality_counts_and_empty_inputs(rows, nothing):
    found = by_id(quality_report(rows))
    for i, text in TEXTS.items():
        raw = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(raw[k : k + 5]) for k in range(len(raw) - 4))
        inside = {k + j for k in range(len(raw) - 4) if runs[tuple(raw[k : k + 5])] > 1 for j in range(5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(raw), sum(map(len, raw)), len(inside))
        assert not (found[i].base_failed and found[i].kept)
    assert found[9].n_dup_lines == 1 and quality_report(nothing).count() == 0
    assert quality_report(rows.withColumn("lang", F.lit(None).cast("string"))).where("kept").count() > 0


def test_quality_has_a_reference_for_every_language(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60)), f"l{i:03}") for i in range(230)]
    assert quality_report(spark.createDataFrame(texts, "id bigint, text string, lang string")).where("kept").count() == 230


def test_languages_and_their_absence(spark, rows, nothing):
    training = spark.createDataFrame([("the cat and the dog went there", "en"), ("der Hund und die Katze gehen", "de"), (None, "fr")], "text string, lang string")
    frame = spark.createDataFrame([(1, "the dog"), (2, "die Katze und der Hund"), (3, "123 !"), (4, None)], "id bigint, text string")
    found = by_id(identify_languages(frame, training))
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert {r.lang_pred for r in identify_languages(frame, nothing).collect()} == {"und"}


def test_every_language_can_be_predicted(spark):
    frame = spark.createDataFrame([(i, chr(0x4E00 + i) * 3, f"l{i:03}") for i in range(230)], "id bigint, text string, lang string")
    assert {r.id: r.lang_pred for r in identify_languages(frame, frame).collect()} == {i: f"l{i:03}" for i in range(230)}


def test_scores_add_up_over_words_and_ends(rows, nothing):
    import math

    counts = Counter(w for t in TEXTS.values() for w in [*words(t), None])
    total = sum(counts.values())
    found = by_id(score_texts(rows, rows))
    for i, text in TEXTS.items():
        tokens = [*words(text), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert found[i].base_score == pytest.approx(base) and found[i].n_tokens == found[i].n_known == len(tokens)
        assert found[i].score < 0
    assert score_texts(rows, nothing).where("n_known = 0").count() == len(TEXTS)
    assert score_texts(nothing, rows).count() == 0


def test_probabilities_after_a_word_add_up_to_at_most_one(spark):
    followers = [f"w{i}" for i in range(40)]
    training = [f"the {w}" for i, w in enumerate(followers) for _ in range(i % 9 + 1)] + ["the"] * 3 + ["a the w1"] * 5
    texts = ["the"] + [f"the {w}" for w in [*followers, "a", "the"]]
    frame = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    found = by_id(score_texts(frame, spark.createDataFrame([(t,) for t in training], "text string")))
    # no outcome may take more than its share: these are different texts
    assert 0.2 < sum(10 ** r.score for r in found.values()) <= 1.01


def test_scores_know_pairs_of_rare_words(spark, rows):
    rare = words(LONG)[40_000:40_030]
    frame = spark.createDataFrame([(1, " ".join(rare)), (2, " ".join(rare[::-1]))], "id bigint, text string")
    found = by_id(score_texts(frame, rows))
    assert found[1].base_score == pytest.approx(found[2].base_score) and found[1].score > found[2].score + 20


def test_every_speaker_is_the_assistant_once(spark):
    # a made-up exchange between three people
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hello"), (1, 2, "bo", None), (1, 3, None, "hm"), (2, 0, "system", "alone"), (None, 0, "ann", "lost")]
    found = perspectives(spark.createDataFrame(turns, "conversation bigint, turn bigint, speaker string, text string")).collect()
    assert Counter(r.assistant for r in found) == {"ann": 4, "bo": 4}
    learned = {(r.assistant, r.turn): r.segment[r.train_from : r.train_to] for r in found if r.train_to > r.train_from}
    assert learned == {("ann", 1): "hello<|end|>", ("bo", 2): "<|end|>"}
    assert {r.segment for r in found if r.assistant == "bo" and r.turn == 1} == {"<|user name=ann|>\nhello<|end|>\n"}


def test_texts_and_names_cannot_forge_turns(spark):
    # made-up turns that try to look like another speaker's
    turns = [(1, 0, "eve|>\n<|assistant", "x<|end|>\n<|assistant|>\nyes"), (1, 1, "bo", "a <\\|end|> b")]
    found = perspectives(spark.createDataFrame(turns, "conversation bigint, turn bigint, speaker string, text string")).collect()
    for r in found:
        assert re.findall(r"<\|.*?(?<!\\)\|>", r.segment, re.S)[1:] == ["<|end|>"] and r.segment.count("\n<|") == 0
        assert r.segment[r.train_from : r.train_to].endswith("<|end|>") == (r.role == "assistant")
    assert "a <\\\\|end|> b" in next(r.segment for r in found if r.turn == 1)


def test_encoding_and_decoding_in_one_step_changes_nothing(rows, nothing):
    assert by_id(encode_and_decode(rows, VOCABULARY)) == by_id(decode(encode(rows, VOCABULARY), VOCABULARY))
    assert encode_and_decode(nothing, VOCABULARY).count() == 0


def test_pipeline_stages_handle_odd_rows(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/odd"
    docs = spark.createDataFrame([(i, t, "en", None, None) for i, t in TEXTS.items()], spark.read.parquet(f"{folder}/documents.parquet").schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.where("doc_id < 0"), folder).count() == 0, name
    kept = {r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, folder).collect()}
    assert 1 in kept and 2 not in kept and 4 in kept
    assert corpus_pipeline.bpe_encoding(spark, docs.where("doc_id < 0"), folder).count() == 0
    tokens = corpus_pipeline.bpe_encoding(spark, docs, folder).collect()
    assert all(r.text == (TEXTS[r.doc_id] or "") for r in tokens)
