"""Corpus operators on small made-up texts, against results worked out by hand or brute force."""

import hashlib
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from netusage.llm import decontamination, dialogues, fingerprints, language, licenses
from netusage.llm import line_duplicates, mixing, near_duplicates, pages, quality, words
from netusage.llm.components import connected_components
from netusage.llm.edit_distance import edit_distance
from netusage.llm.words import word_hashes
from netusage.session import shared_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n))


def documents(spark, texts, **more):
    return spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts], DOCS)


def test_words_are_cut_at_ascii_punctuation_and_text_ends():
    hashes, bounds = word_hashes(pa.array(["Ab-é1", None, "", "ab", "x" * 200_000 + " é1"]))
    assert bounds.tolist()[:5] == [0, 2, 2, 2, 3]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[-1]


def test_test_passages_exact_near_and_short(spark):
    words = [f"w{i}" for i in range(12)]
    near = words[:5] + ["extra"] + words[5:]
    docs = documents(spark, [(1, "a " + " ".join(words[:11]) + " b"), (2, " ".join(near[:11])), (3, "tiny item"), (4, None), (4, ""), (None, "tiny, ITEM!")])
    tests = spark.createDataFrame([(7, " ".join(words)), (10, "Tiny item"), (None, "a"), (8, None)], "item_id long, text string")
    rows = decontamination.find_test_passages(docs, tests, block_words=5).collect()
    got = {(r.doc_id, r.n_words): (r.n_hit, r.n_items, r.n_near_items, r.contaminated) for r in rows}
    assert len(rows) == 6
    assert got[1, 13] == (11, 1, 1, True) and got[2, 11] == (0, 0, 1, False)
    assert got[3, 2] == got[None, 2] == (2, 1, 1, True) and got[4, 0] == (0, 0, 0, False)
    kept = decontamination.drop_contaminated(docs, tests)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 4, 4]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{x: 100 for x in range(100, 130)}}


def test_near_duplicates_form_classes(spark):
    rng = random.Random(3)
    base, other = sentence(rng, 200).split(), sentence(rng, 200)
    edited = base[:50] + ["new"] + base[52:]
    docs = documents(spark, [(5, " ".join(base)), (2, " ".join(edited)), (9, other), (9, other), (11, None), (12, ""), (None, other)])
    rows = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id or -1, r.class_id, r.n_class) for r in rows) == [(-1, 9, 3), (2, 2, 2), (5, 2, 2), (9, 9, 3), (9, 9, 3), (11, 11, 1), (12, 12, 1)]
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [2, 9, 11, 12]


def variant(rng, words, share):
    """The words with a share of them replaced at random places."""
    gone = set(rng.sample(range(len(words)), round(share * len(words))))
    return [sentence(rng, 1) + "x" if i in gone else x for i, x in enumerate(words)]


def sketched(texts):
    """Words of texts, and the set of sketches of each."""
    words, bounds = word_hashes(pa.array(texts))
    keys, text = near_duplicates.text_sketches(words, bounds)
    found = [set() for _ in texts]
    for key, i in zip(keys.tolist(), text.tolist(), strict=True):
        found[i].add(key)
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], found


def classes_of_all_pairs(texts):
    """By brute force: the least text that each is tied to by pairs that share a sketch and align."""
    words, keys = sketched(texts)
    home = list(range(len(texts)))
    for i, a in enumerate(words):
        for j in range(i):
            if home[i] != home[j] and keys[i] & keys[j]:
                if edit_distance(a, words[j], int(0.2 * max(len(a), len(words[j])) + 1e-9)) is not None:
                    low, high = sorted((home[i], home[j]))
                    home = [low if x == high else x for x in home]
    return home


@pytest.mark.parametrize("block", [1000, 6])
def test_classes_equal_those_of_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(11)
    texts = []
    for size, n in ((120, 40), (12, 30), (40, 30)):
        base = sentence(rng, size).split()
        texts += [" ".join(variant(rng, base, rng.choice([0.02, 0.08, 0.12, 0.2, 0.3]))) for _ in range(n)]
    # Many unlike texts with a passage in common.
    passage = sentence(rng, 30)
    texts += [f"{passage} {sentence(rng, 40)}" for _ in range(30)]
    rows = near_duplicates.near_duplicate_classes(documents(spark, enumerate(texts))).collect()
    assert [r.class_id for r in sorted(rows)] == classes_of_all_pairs(texts)


def share_found(rng, n_words, change, n=400):
    """The share of texts that have a sketch in common with their changed version."""
    bases = [sentence(rng, n_words).split() for _ in range(n)]
    _, keys = sketched([" ".join(x) for base in bases for x in (base, change(base))])
    return sum(bool(a & b) for a, b in zip(keys[::2], keys[1::2], strict=True)) / n


@pytest.mark.parametrize("n_words", [10, 20, 40, 60, 80, 300])
def test_texts_with_a_fifth_of_their_words_replaced_share_a_sketch(n_words):
    rng = random.Random(13)
    assert share_found(rng, n_words, lambda base: variant(rng, base, 0.2)) >= (0.95 if n_words >= 300 else 0.9)


def test_moved_passages_share_fewer_sketches():
    rng = random.Random(14)
    base = sentence(rng, 600).split()
    passages = [base[i : i + 30] for i in range(0, 600, 30)]
    rng.shuffle(passages)
    _, (one, moved) = sketched([" ".join(base), " ".join(w for p in passages for w in p)])
    assert len(one & moved) < 0.7 * len(one)


@pytest.mark.parametrize("block", [20_000, 3])
def test_repeated_lines_go_after_their_first_place(spark, monkeypatch, block):
    monkeypatch.setattr(line_duplicates, "BLOCK", block)
    rng = random.Random(4)
    line, other = sentence(rng, 12), sentence(rng, 12)
    copies = [line[:i] + "#" + line[i + 1 :] for i in (3, 20, 30, 40)]
    docs = documents(spark, [(3, f"{line}\n{other}\nshort"), (1, f"short\n{copies[0]}"), (2, "\n".join(copies[1:])), (4, None), (5, "")])
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert got == {3: (f"{other}\nshort", 3, 1), 1: (f"short\n{copies[0]}", 2, 0), 2: ("", 3, 3), 4: (None, 0, 0), 5: ("", 1, 0)}


def test_short_sentences_go_only_if_they_equal_an_earlier_one(spark):
    docs = documents(spark, [(1, "Sign up for news.\nSee also\n请在这里注册新闻。"), (2, "Sign up for news.\nSee also\nSign up for views."), (3, "请在这里注册新闻。\n注册")])
    got = {r.doc_id: (r.text, r.n_removed) for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert got == {1: ("Sign up for news.\nSee also\n请在这里注册新闻。", 0), 2: ("See also\nSign up for views.", 1), 3: ("注册", 1)}


def test_quality_and_language_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = [(i, sentence(rng, 60).capitalize() + "." if i % 4 else "BUY!! " * 50 + sentence(rng, 5)) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 3)] + [(1, None, None)], "doc_id long, quality int, toxic int")
    kept = [r.doc_id for r in quality.keep_good_documents(docs, labels).collect()]
    assert len(set(kept) ^ {i for i in range(400) if i % 4}) <= 4
    empty = quality.learn_quality(docs.limit(0), labels)
    assert quality.score_quality(docs.limit(3), empty).count() == 3
    two = docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xx").otherwise("yy"))
    two = two.withColumn("text", F.when(F.col("lang") == "xx", F.translate("text", "abcde", "vwxyz")).otherwise(F.col("text")))
    model = language.learn_languages(two.where("doc_id % 4 > 0"))
    odd = two.where("doc_id % 4 > 0").select("doc_id", "lang", "text")
    found = language.identify_languages(odd, model).join(odd, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    blank = language.identify_languages(documents(spark, [(1, None), (2, "12 !")]), model)
    assert {(r.lang_pred, r.score) for r in blank.collect()} == {("und", 0.0)}


def test_mix_meets_its_targets(spark):
    rows = [(i, "word " * 20 + ("court" if i % 3 else ""), ["en", "de", None][i % 10 // 4], f"s{i % 7 // 4}", 0) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.sample_to_targets(docs, budget=1.0)
    tokens = {r.source: r.t for r in drawn.groupBy("source").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("t")).collect()}
    raised = {"s0": (4 / 7) ** mixing.SMOOTHING, "s1": (3 / 7) ** mixing.SMOOTHING}
    assert abs(tokens["s0"] / sum(tokens.values()) - raised["s0"] / sum(raised.values())) < 0.02
    assert mixing.sample_to_targets(documents(spark, [(1, None), (2, " ")])).count() == 0


def test_each_speaker_is_the_assistant_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "yo <|im_end|>"), (1, 1, "bob", "yo <|im_end|>"), (1, 2, None, None), (1, 3, "system", "s"), (None, 0, "x", "y")]
    rows = dialogues.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, speaker string, text string")).collect()
    learned = {r.perspective: [r.rendered[m.start : m.end] for m in r.mask] for r in rows}
    assert learned == {"ann": ["hi<|im_end|>"], "bob": ["yo < |im_end|><|im_end|>"], "unknown": ["<|im_end|>"]}
    assert all(r.rendered.count("<|im_start|>assistant\n") == 1 and r.n_turns == 4 for r in rows)


def test_fingerprints_tell_equal_edited_and_other_texts(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 150) for _ in range(60)]
    rows = fingerprints.fingerprint_stability(documents(spark, [*enumerate(texts), (60, texts[0]), (61, None), (62, "")])).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 63 and by_id[0].fingerprint == by_id[60].fingerprint and by_id[61].fingerprint == by_id[62].fingerprint
    assert sum(r.near_edited > r.near_next for r in rows[:60]) >= 50 and by_id[61].near_next == 1.0


@pytest.mark.parametrize("n_words", [20, 300, 6000])
def test_every_telling_word_counts_in_a_fingerprint(n_words):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(n_words)]
    lexicon = np.ones(1 << fingerprints.TABLE_BITS, bool)
    places = rng.sample(range(n_words), 20)
    texts = [" ".join([*words[:i], "other", *words[i + 1 :]]) for i in places]
    half, short = " ".join(words[: n_words // 2] + [f"v{i}" for i in range(n_words // 2)]), " ".join(words[: n_words // 10])
    found = fingerprints.fingerprints(pa.array([" ".join(words), half, short, *texts]), lexicon)
    to_first = fingerprints.likeness(tuple(x[[0] * len(found[0])] for x in found), found)
    assert to_first[0] == 1 and 0.05 < to_first[1] < 0.8 and (n_words < 300 or to_first[2] > 0)
    assert all(0.5 < x < 1 for x in to_first[3:])
    assert len(set(fingerprints._as_text(found).to_pylist())) == len(texts) + 3


def test_edited_texts_have_the_hash_of_their_characters(spark):
    texts = {4: "héllo wörld", 7: "", 9: "abc", 12: "a longer text 漢字"}
    rows = {r.doc_id: r for r in fingerprints.fingerprint_stability(documents(spark, texts.items())).collect()}
    for (i, own), after in zip(texts.items(), [*list(texts.values())[1:], texts[4]], strict=True):
        half = len(own) // 2
        assert rows[i].edited_sha256 == hashlib.sha256((own[: len(own) - half] + after[:half]).encode()).hexdigest()


def test_documents_are_compared_across_ranges_without_stored_results(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_BYTES", 400, raising=False)
    rng = random.Random(10)
    texts = [(i, sentence(rng, rng.randrange(40))) for i in [None, *range(-5, 80), 2**60, 2**60 + 1]]
    texts = sorted([*texts, texts[0], *[texts[30]] * 20], key=lambda x: (x[0] is not None, x[0] or 0))
    stored = set(Path(shared_dir(spark)).glob("*"))
    rows = fingerprints.fingerprint_stability(documents(spark, rng.sample(texts, len(texts)))).collect()
    expected = []
    for (i, own), (_, after) in zip(texts, [*texts[1:], texts[0]], strict=True):
        half = len(own) // 2
        expected.append((i, hashlib.sha256((own[: len(own) - half] + after[:half]).encode()).hexdigest()))
    assert Counter((r.doc_id, r.edited_sha256) for r in rows) == Counter(expected)
    assert set(Path(shared_dir(spark)).glob("*")) == stored
    assert fingerprints.fingerprint_stability(documents(spark, []).limit(0)).count() == 0


def test_language_is_learned_from_all_of_a_text(spark):
    rng = random.Random(9)
    # Every text opens with the same long preface; only its end tells the language.
    preface = sentence(rng, 400)
    ends = [sentence(rng, 100) for _ in range(300)]
    docs = [(i, f"{preface} {x if i % 2 else x.translate(str.maketrans('abcde', 'vwxyz'))}", f"l{i % 2}", "s", 0) for i, x in enumerate(ends)]
    docs = spark.createDataFrame([*docs, docs[5], (None, "x", "l1", "s", 0)], DOCS)
    found = language.identify_languages(docs, language.learn_languages(docs, sample=200)).where("doc_id is not null")
    assert found.where("lang_pred = concat('l', doc_id % 2)").count() >= 0.95 * 301
    assert language.learn_languages(docs.limit(0)) is None


def test_notices_with_typing_errors(spark):
    docs = documents(spark, [(1, "x Released undr the MIT licence."), (2, "the MIT License, Apache-License"), (3, None), (4, "permit licenses")])
    got = {r.doc_id: r for r in licenses.find_notices(docs).collect()}
    assert (got[1].base_labels, got[1].labels) == ("", "mit") and 0 < got[1].score < 1
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (2, 1, 3, "apache,mit")
    assert (got[3].n_words, got[3].score, got[4].labels) == (0, 0.0, "")


def test_very_many_notices_in_one_text(spark):
    n = 100_000
    docs = documents(spark, [(1, "é apache license " * n), (2, None)])
    start = time.monotonic()
    found = {r.doc_id: r for r in licenses.find_notices(docs).drop("spans").collect()}
    assert time.monotonic() - start < 60
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (3 * n, n, 1, 3 * n - 2)
    assert (found[2].n_words, found[2].n_base, found[2].first_word) == (0, 0, None)


def test_recurring_branches_leave_pages_without_declared_parts(spark):
    html = "<body><div class=a><p>Home &amp; more</div><div class=b><p>Story {0}<p>Text  <b>{0}</b> goes on</div><div class=comments>no</div>"
    rows = [(i, f"http://h.example/{i}", html.format(i)) for i in range(20)] + [(20, None, None), (21, "x", "<article><nav>m</nav><h1>T</h1>a<br>b</article>z")]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Story {i}\nText {i} goes on" for i in range(20)}, 20: "", 21: "T\na b"}


def test_notices_recurring_in_articles_are_removed(spark):
    page = '<body id="post-{0}" class="p{0}"><article><h1>Title {0}</h1><p>Story {0}</p><p>{1}</p><div class=x7>Read our rules</div></article>'
    rows = [(i, "http://h.example/", page.format(i, "Quoted by some" if i < 8 else f"End {i}")) for i in range(20)]
    rows += [(i, "http://copies.example/", "<article><p>Same text</p></article>") for i in range(20, 30)]
    got = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"Title {i}\nStory {i}\n" + ("Quoted by some" if i < 8 else f"End {i}") for i in range(20)},
        **dict.fromkeys(range(20, 30), "Same text"),
    }


def test_layouts_count_towards_importance(spark):
    # Either list has the same contents on all pages; the second one's entries differ in number.
    rows = [(i, "http://h.example/", "<ul class=a><li>x</ul><ul class=b>" + "<li>y" * (i + 1) + "</ul>") for i in range(8)]
    tree = pages.site_style_tree(spark.createDataFrame(rows, "page_id long, url string, html string")).where("content is null")
    assert {r.path: round(r.importance, 6) for r in tree.collect()} == {"/ul.a/li": 0.0, "/ul.b/li": pages.LAYOUT_SHARE}


def test_a_quote_left_open_ends_with_its_tag():
    assert [text for _, _, text in pages.blocks('<div><p title="x>two</p><p>three')] == ["two", "three"]
    assert pages.blocks("<p " + "'\"" * 50_000) != []


def test_words_longer_than_a_piece_count_once(monkeypatch):
    texts = pa.array(["ab" * 40 + " c", None, "ab" * 40, "x" * 16, "x" * 16 + "y", "é" * 20 + "-" + "z" * 33])
    hashes, bounds = words.word_hashes(texts)
    monkeypatch.setattr(words, "PIECE", 16)
    in_pieces, same_bounds = words.word_hashes(texts)
    assert np.diff(bounds).tolist() == np.diff(same_bounds).tolist() == [2, 0, 1, 1, 1, 2]
    assert in_pieces.tolist() == hashes.tolist()
