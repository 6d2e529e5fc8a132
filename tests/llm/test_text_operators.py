"""Operators on documents against plain versions, over small tables made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickstack.llm import (
    components,
    exact_copies,
    language_id,
    linking,
    main_text,
    mixing,
    near_copies,
    packing,
    private_data,
    repeated_passages,
    secret_scan,
    staging,
    vector_search,
    word_codes,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, copies long, block long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Copies, near copies, shared passages, nulls, empty, one-word and long texts."""
    pick = random.Random(7)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("a", "en", "io", "urn", "Ä", "ost.")]
    base = [" ".join(pick.choices(words, k=n)) for n in (60, 90, 150, 400, 3000)]
    near = base[3].split()
    near[200] = "changed"
    passage = " ".join(pick.choices(words, k=45))
    return [None, "", " \t", "one", "ONE", *base, *base[:2], base[0].upper(), " ".join(near), f"{passage} a b",
            f"c d {passage}", "x " * 70, "mail a.b@c.org or 10.2.3.4 and 4539 1488 0343 6467", None, ""]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0, "x", 9, 9) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(spark, docs, nothing):
    groups = defaultdict(list)
    for i, text in enumerate(made_up_texts()):
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), text or "")].append(i)
    index = exact_copies.new_index(spark, docs)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies.find_copies(docs, index).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert index.entries().count() == len(groups)
    later = docs.withColumn("doc_id", F.col("doc_id") + 1000)
    assert exact_copies.without_copies(later, index).count() == 0
    assert exact_copies.find_copies(nothing, index).count() == 0


def test_near_copies(docs, nothing):
    classes = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    texts = made_up_texts()
    same = {(a, b) for a in classes for b in classes if a < b and classes[a] == classes[b]}
    assert same == {(5, 10), (6, 11), (8, 13), (14, 15)}
    assert len(classes) == len(texts)
    assert near_copies.without_near_copies(docs).count() == len(texts) - 4
    assert near_copies.near_copy_classes(nothing).count() == 0


def test_near_copies_of_a_large_group_stay_together(spark):
    pick = random.Random(3)
    base = [f"w{pick.randrange(5000)}" for _ in range(200)]
    rows = []
    for i in range(120):
        words = list(base)
        words[pick.randrange(200)] = f"new{i}"
        rows.append((i, " ".join(words)))
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("class_id").distinct().count() == 1


def test_a_text_in_many_buckets_changes_its_class_once(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1 :]]) for i in range(0, 200, 5)]
    joined = []

    def moved(df, moves, column):
        joined.append(df.count())
        return components.moved(df, moves, column)

    monkeypatch.setattr(linking, "moved", moved)
    found = near_copies.near_copy_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.class_id for r in found.collect()} == {0}
    assert 0 < max(joined) <= len(texts)


def test_texts_outside_the_largest_class_meet_each_member_once(spark):
    rows = [(1, (0.0, i, class_id, True)) for i, class_id in ((1, 1), (2, 1), (3, 1), (4, 4))]
    members = spark.createDataFrame(rows, "bucket long, m struct<rank: double, id: long, class_id: long, opens: boolean>")
    pairs = linking._all_pairs(members).select("a.id", "b.id").collect()
    assert sorted(map(tuple, pairs)) == [(1, 4), (2, 4), (3, 4)]


def test_texts_that_differ_in_repeats_alone_are_told_apart():
    few, many = (word_codes.coded_words(("x " * n + "y z").encode())[1] for n in (20, 60))
    differing = near_copies.parities(few) ^ near_copies.parities(many)
    assert 30 < sum(int(part).bit_count() for part in differing.view("u8")) <= 40


def test_sketches_are_dealt_out_once(spark, docs, monkeypatch):
    written = {}
    monkeypatch.setattr(near_copies, "staged", lambda df, name: written.setdefault(name, df) and staging.staged(df, name))
    near_copies.near_copy_classes(docs)
    shared = written["shared"]
    shared.collect()
    plan = shared._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = [line for line in plan.splitlines() if re.search(r"\+- Exchange hashpartitioning\((id|bucket)", line)]
    assert len(dealt) == 1


def test_similarity_equals_the_plain_alignment():
    pick = random.Random(1)
    for _ in range(200):
        a = [pick.choice("abcdef") for _ in range(pick.randrange(1, 30))]
        b = [w for w in a if pick.random() > 0.1] + [pick.choice("abcdef")] * pick.randrange(3)
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next_row(row, x, b)
        plain = row[-1] / (len(a) + len(b) - row[-1])
        assert near_copies.similarity(a, b, 0.6) == (pytest.approx(plain) if plain >= 0.6 else 0)


def _next_row(above: list[int], x: str, b: list[str]) -> list[int]:
    row = [0]
    for j, y in enumerate(b):
        row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row


def test_mixing(spark, docs, nothing):
    plan = mixing.mixing_plan(docs).collect()
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r["size"] for r in plan))
    assert all(0 <= r.copies <= 3 for r in plan)
    assert sorted(plan) == sorted(mixing.mixing_plan(docs.repartition(5)).collect())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs).count() == sum(r.copies for r in plan)
    assert mixing.mixing_plan(nothing).count() == 0


def test_repeated_rows_and_null_ids_in_every_stage(spark):
    texts = {i: " ".join(f"word{i}x{j}" for j in range(40)) for i in range(4)}
    rows = [(1, texts[0])] * 4 + [(None, texts[1])] * 2 + [(None, texts[2]), (7, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id long, text string, lang string, source string")
    once = sorted([(1, texts[0]), (None, texts[1]), (7, texts[2]), (None, texts[3])], key=str)

    def found(df):
        return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)

    assert found(corpus_pipeline.in_known_language(spark, docs, "")) == sorted(rows, key=str)
    index = exact_copies.new_index(spark, docs)
    assert found(exact_copies.without_copies(docs, index)) == once
    assert exact_copies.without_copies(docs.where("doc_id is null"), index).count() == 0
    assert found(exact_copies.without_copies(docs.where("doc_id = 1"), index)) == [(1, texts[0])]
    assert found(near_copies.without_near_copies(docs)) == once
    assert found(mixing.mixed(docs)) == sorted(rows, key=str)


def test_repeated_passages(docs, nothing):
    seen, expected = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    for first in (5, 10, 20):
        found = repeated_passages.without_repeats(docs, first=first).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    rows = packing.packed(docs, file, capacity=256, with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert ids == {
        i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(made_up_texts())}
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.packed(nothing, file).count() == 0


def test_chunks_encode_like_whole_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    known, tokenizer = packing.ChunkIds(content), Tokenizer.from_str(content)
    for text in ("İstanbul ΣΑΣ, <|endoftext|> it's I'M.", "a b\tc\r\nd\x1ce don't... 12,5% ½ x!?(", "A1. 'S. x's,", "İ é 北京 ß ǅabc ŉ plain words", "",
                 "wordİ; É, H\u0331. ÀÉ?! a_. 1. ÷. x"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert known.of_text(text) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_case_and_final_punctuation_share_a_chunk():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = packing.ChunkIds(file.read())
    known.of_text("Été, ÉTÉ! été. été")
    assert [chunk for chunk in known.known if "t" in chunk.lower()] == ["été"]


def test_tokenizing_leaves_little_memory_behind(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        known = packing.ChunkIds(file.read())
    monkeypatch.setattr(packing, "LEFT", 2)
    before = known.of_text("one two three")
    known.rest()
    assert not known.known and known.of_text("one two three") == before


def test_word_codes_tell_words_apart():
    for text in ("", " \t\n", "a", " ab ba  é\x0be\u0301 ab\r\naab aba \x1c ab", "x" * 5000 + " x " + "x" * 4999):
        words = [m[0] for m in WORD.finditer(text)]
        starts, codes = word_codes.coded_words(text.encode())
        assert starts.tolist() == [len(text[: m.start()].encode()) for m in WORD.finditer(text)]
        assert len(set(codes.tolist())) == len(set(words)) == len(set(zip(words, codes.tolist())))


def test_languages(spark, nothing):
    samples = {"en": "the house and the garden", "fr": "la maison et le jardin", "de": "das haus und der garten"}
    rows = [(i, f"{text} {i}", lang, None) for i, (lang, text) in enumerate([*samples.items()] * 5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = language_id.fit(labelled)
    asked = spark.createDataFrame(
        [(1, "the gardens"), (2, "les jardins"), (3, "gartenhaus"), (4, None), (5, "12 !"), (6, "")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict(asked, model).collect()} == {
        1: "en", 2: "fr", 3: "de", 4: "und", 5: "und", 6: "und"}
    untaught = language_id.predict(asked, language_id.fit(nothing)).collect()
    assert {(r.lang_pred, r.score) for r in untaught} == {("und", 0.0)}


def test_a_tiny_share_of_the_texts_still_teaches(spark):
    texts = spark.range(2_000_000).select(F.concat(F.lit("the the "), "id").alias("text"), F.lit("en").alias("lang"))
    assert language_id.fit(texts, max_documents=1).languages == ["en"]
    assert 300 < staging.sample_of_texts(texts, 400).count() < 500


def test_private_data(spark, docs, nothing):
    # Made-up card numbers: the last one has a wrong check digit but stands among valid ones.
    valid, wrong = "4539148803436467", "4539148803436460"
    rows = [(i, f"card {valid} paid {valid} then {valid}") for i in range(30)] + [(99, f"{valid} or {valid} or {wrong}")]
    cards = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in private_data.find_private_data(cards, private_data.fit(cards)).collect()}
    assert [(s.kind, s.start, s.exact) for s in found[99]] == [("card", 0, True), ("card", 20, True), ("card", 40, False)]
    found = {r.doc_id: r.spans for r in private_data.find_private_data(docs, private_data.fit(docs)).collect()}
    assert [s.kind for s in found[17] if s.exact] == ["email", "ip", "card"]
    assert not any(s for i, s in found.items() if i != 17)
    assert private_data.find_private_data(nothing, private_data.fit(nothing)).count() == 0


def test_secrets(spark, nothing):
    # Made-up credentials: one string in a single source, one copied into many.
    own, copied = "Zk3" + "aB9x" * 6, "Ex4" + "mPl3" * 6
    rows = [(i, f"é key {copied} end", f"s{i}") for i in range(6)]
    rows += [(10, f"password = hunter22 {own}", "s1"), (11, "token: abc", None), (12, None, "s2"), (13, "", "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans]
             for r in secret_scan.find_secrets(docs).collect()}
    assert found.pop(10) == [("assign", 0, 19), ("opaque", 20, 20 + len(own))]
    assert len(found) == 9 and not any(found.values())
    assert secret_scan.find_secrets(nothing).count() == 0


def test_secrets_of_one_owner_are_live_in_any_number_of_documents(spark):
    # Made-up credentials: one in many copies of a text, one in many different texts.
    copied, spread = "Zk3" + "aB9x" * 6, "Ex4" + "mPl3" * 6
    rows = [(i, f"key {copied}", "s1") for i in range(30)] + [(100 + i, f"{i} key {spread}", "s2") for i in range(30)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id < 100, len(r.spans), r.spans[0].live, r.spans[0].documents) for r in found if r.spans} == {
        (True, 1, True, 1), (False, 1, True, 30)}
    assert all(r.spans for r in found)


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; short", "plain & short"),
    ("<nav><a>Home</a></nav><article><h1>A  b</h1><p>c<br>d<p>e<div class='ad'>buy</div>f</article><footer>x</footer>",
     "A b\n\nc d\n\ne\n\nf"),
    ("<script>var a='<p>no</p>'</script><div id=comments>hi</div><p>yes &eacute;", "yes é"),
    ("<p>" + "long text " * 30 + "</p><aside>no</aside><p>tiny</p>", ("long text " * 30).strip()),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


def test_main_text_outside_articles_and_after_adverts():
    long, medium, short = "long text " * 300, "some more words " * 8, "Short."
    paragraphs = [long.strip(), medium.strip(), short, medium.strip()]
    advert = "<aside>no</aside>"
    body = advert.join(f"<p>{text}</p>" for text in paragraphs)
    whole = "\n\n".join(paragraphs)
    assert main_text.main_text(body) == whole
    assert main_text.main_text(f"<div>{body}</div>{advert}<article>A teaser</article>") == whole
    assert main_text.main_text(f"<article><p>Title</p>{advert}{body}{advert}<p>End</p></article>") == f"Title\n\n{whole}\n\nEnd"


@pytest.mark.parametrize("page, text", [
    ('<div class="content with-sidebar"><h1 class="post-header">Title</h1><p>Long enough</p></div>', "Title\n\nLong enough"),
    ('<div id="no-comments"><article>Text</article></div><div class="ad">buy</div>', "Text"),
    ('<div class="sidebar"><article>Text</article></div>', "Text"),
    ('<div class="post-header"><h1>Title</h1></div><p>And a much longer text', "Title\n\nAnd a much longer text"),
    ('<p class="notice">gone<p>First text<ul><li class="share">gone<li>Second text</ul><p>Third text', "First text\n\nSecond text\n\nThird text"),
    ('<div><div class="ad">gone<p>too</div><p>Some more text</div><p>End', "Some more text\n\nEnd"),
    ('<p>Short text</p><div id="comments"><article class="comment">A comment longer than the text</article></div>', "Short text"),
    ('<article>Main text</article><div class="related"><article>Teaser</article></div>', "Main text"),
    ('<div class="ad">An advert longer than the text</div><article>Short text</article>', "Short text"),
    ('<table><tr><td class="ad">gone<td>Text of a cell<tr><td>More</table>', "Text of a cell\n\nMore"),
])
def test_main_text_in_and_beside_marked_elements(page, text):
    assert main_text.main_text(page) == text


def test_nearest_vectors(spark):
    pick = random.Random(5)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(5)]) for i in range(200)]
    rows += [(200 + i, rows[3][1]) for i in range(20)] + [(300, None), (310, [1.0, None, 0.0, 0.0, 0.0]), (320, [float("nan")] * 5)]
    ints = {i: [int(256 * x // 1) for x in v] for i, v in rows if i < 300}
    expected = set()
    for q in (i for i in ints if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 10 == 0, block=64)
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.nearest(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_digest_is_of_the_lowered_text(spark):
    row = spark.createDataFrame([("ÀBC",)], "text string").select(exact_copies.text_digest("text").alias("d")).first()
    assert bytes(row.d) == hashlib.sha256("Àbc".encode()).digest()
