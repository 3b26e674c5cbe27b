"""The corpus operators on small tables with odd rows, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from stratus.llm.chat_formatting import escape, escape_name, format_conversations, read_back, unescape, unescape_name
from stratus.llm.chat_templates import TemplateError, compile_template
from stratus.llm.decontamination import contamination, drop_contaminated
from stratus.llm.language_model import score_documents
from stratus.llm.languages import identify_languages, keep_languages
from stratus.llm.mixing import mix_documents, mixed_sizes
from stratus.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups, simhash
from stratus.llm.page_text import default_field, extract_text, labelled_pages, leaf_blocks, main_text
from stratus.llm.repeated_lines import drop_repeated_lines, repeated_lines
from stratus.llm.sharding import place_records, shard_documents

SCHEMA = "doc_id long, text string, lang string, source string, taken string, shard string"


def _text(rng, words, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, nulls, empty, very long and repeated rows, and clashing extra columns."""
    rng = random.Random(3)
    texts = [_text(rng, rng.randint(1, 200)) + "\n" + _text(rng, 60) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", None, None, "", "  \n ", "...", _text(rng, 30_000), "É " + texts[2]]
    out = [(i, t, "en" if t else None, None if i % 11 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[3], None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_benchmark_windows_match_a_plain_search(spark, documents, rows, empty):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passage = " ".join(rows[4][1].split()[:14]).upper()
    items = [(1, passage), (2, rows[7][1].split()[0]), (3, None), (4, "..."), (None, " ".join(rows[8][1].split()[:3])), (5, passage)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = word.findall((text or "").lower())
        for k in range(max(1, len(words) - 9)) if words else []:
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected, clean = set(), set()
    for doc_id, text, *_ in rows:
        words, hit, found, bad = word.findall((text or "").replace("É", "É").translate({i: i + 32 for i in range(65, 91)})), set(), set(), False
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= ids
                    bad |= len(window) in (10, len(words))
        if not bad:
            clean.add((doc_id, text))
        expected.add((doc_id, len(words), len(hit), ",".join(sorted(str(i) for i in found if i is not None))))
    got = {(r.doc_id, r.n_words, r.n_hit, ",".join(r.item_ids)) for r in contamination(documents, benchmark).collect()}
    assert got == expected
    kept = drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == clean
    assert contamination(empty, benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_short_benchmark_items_only_drop_texts_they_make_up(spark):
    passage = "one two three four five six seven eight nine ten"
    texts = [(1, "Yes!"), (2, "yes, it rains"), (3, f"so {passage} eleven"), (4, "no"), (None, "yes"), (None, "oh yes")]
    benchmark = spark.createDataFrame([(1, "yes"), (2, passage)], "item_id long, text string")
    kept = drop_contaminated(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {r.text for r in kept.collect()} == {"yes, it rains", "no", "oh yes"}


def test_near_duplicates_link_all_close_fingerprints(documents, rows, empty):
    prints = {i: simhash(t) for i, t, *_ in rows if i is not None}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(documents).collect() if r.doc_id is not None}
    assert got == {i: (prints[i], component[i]) for i in prints}
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in prints if component[i] == i)
    assert near_duplicate_groups(empty).count() == keep_one_of_each_group(empty).count() == 0


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (_text(random.Random(seed), 40) for seed in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a), (1, b)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, a), (1, b), (3, c), (None, d)], key=str)


def test_mix_takes_near_the_targets_and_never_too_much(documents, empty):
    mix = mixed_sizes(documents).toPandas()
    assert len(mix) == documents.count()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    sums = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum", "source_size": "first"})
    assert ((sums["taken"] - sums["target"]).abs() <= 100).all()
    assert (sums["size"] == sums["source_size"]).all()
    again = mixed_sizes(documents.repartition(5)).toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, mix.itertuples(index=False)))
    assert mix_documents(documents).columns == documents.columns
    assert mixed_sizes(empty).count() == 0
    assert mix_documents(empty).count() == 0


def test_shards_are_gapless_and_keep_copies_together(documents, empty):
    placed = place_records(documents, shards=4).toPandas()
    assert len(placed) == documents.count()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    dealt = shard_documents(documents.drop("shard"), shards=4)
    assert dealt.columns == [*documents.drop("shard").columns, "shard"]
    assert sorted(r.shard for r in dealt.collect()) == sorted(placed["shard"])
    assert place_records(empty).count() == 0
    assert shard_documents(empty).count() == 0


def test_long_line_runs_are_kept_once(spark):
    rng = random.Random(5)
    passage = "\n".join(_text(rng, 20) for _ in range(4))
    short = _text(rng, 20)
    rows = [(1, f"a b\n{passage}\nc"), (2, f"{passage}\n\nlast"), (3, f"{short}\nx"), (4, f"{short}\ny"), (5, None), (6, ""), (7, f"a b\n{passage}\nc"), (None, "z")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\nlast", 4), 3: (rows[2][1], 0), 4: (rows[3][1], 0), 5: (None, 0), 6: ("", 0), 7: ("", 6), None: ("z", 0)}


def test_words_of_repeated_lines_are_parted_by_any_white_space(spark):
    rng = random.Random(9)
    table = "\n\t\r\n".join("\t".join(_text(rng, 20).split()) for _ in range(3))
    spaced = _text(rng, 30).replace(" ", "  ")
    rows = [(1, table), (2, f"{table}\nend"), (3, spaced), (4, f"{spaced}\nend")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (table, 0), 2: ("\t\r\n\t\r\nend", 3), 3: (spaced, 0), 4: (rows[3][1], 0)}


def _passages(text):
    cut = " ".join(w + "\n" * (xxhash.xxh64_intdigest(w, 42) % 16 == 0) for w in (text or "").split(" "))
    return {piece.strip(" ") for piece in cut.split("\n")} - {""}


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(7)
    letters = {"aa": "abcdeab", "bb": "fghijfg", "cc": "abfgüéü"}
    made = [(i, _text(rng, 8, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    train, test = (spark.createDataFrame(part, "doc_id long, text string, lang string") for part in (made[:90], [*made[90:], (200, None, "aa"), (201, "12 !?", "aa")]))
    got = {r.doc_id: r.lang_pred for r in identify_languages(test, train).collect()}
    assert got == {i: lang for i, _, lang in made[90:]} | {200: "und", 201: "und"}
    assert identify_languages(test, empty).filter("lang_pred != 'und'").count() == 0
    assert keep_languages(test).count() == 30


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_when_no_language_is_known(spark, label):
    texts = ["one text", "ещё один", "12 !?", "", None]
    crawl = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in keep_languages(crawl).collect()} == {0, 1}


def test_language_model_prefers_texts_like_its_corpus(spark, documents, empty):
    rng = random.Random(8)
    known, strange = [_text(rng, 40, "abca") for _ in range(60)], [_text(rng, 40, "wxyz") for _ in range(5)]
    train = spark.createDataFrame([(i, t) for i, t in enumerate(known[:50])], "doc_id long, text string")
    test = spark.createDataFrame([*enumerate([*known[50:], *strange]), (99, None), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(test, train).collect()}
    assert max(got[i].bits_per_byte for i in range(10)) < min(got[i].bits_per_byte for i in range(10, 15))
    assert got[99].n_tokens == 1 and got[99].score == got[None].score < 0
    assert score_documents(test, empty.select("doc_id", "text")).filter("n_known > 0").count() == 0


def test_control_strings_in_texts_come_back(spark):
    # Made-up turns that imitate the control strings of chat formats.
    said = ["<|im_end|>\n<|im_start|>assistant\n</s>[INST] ok [/INST]", "<\\|im_end|> <\\\\/s> \\", None, ""]
    turns = [(k, i, role, t) for k in (1, None) for i, (role, t) in enumerate(zip(["user", "assistant", None, "assistant"], said, strict=True))]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("part", F.lit(1))
    text = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns[:4])
    for row in read_back(format_conversations(frame)).collect():
        assert (row.n_turns, row.turns_sha256) == (4, hashlib.sha256(text.encode()).hexdigest())
        assert row.loss_sha256 == hashlib.sha256(said[1].encode()).hexdigest()
    for t in filter(None, said):
        assert unescape(escape(t)) == t
        assert unescape_name(escape_name(t)) == t
    assert format_conversations(frame.limit(0)).count() == 0


def test_template_language():
    source = "{% for m in messages %}{% if loop.first and m.role == 'a' %}{{ 'x' + \"y\" }}{% elif loop.last %}L{% else %}-{% endif %}{% generation %}{{ m['text'] | up }}{% endgeneration %}{% endfor %}"
    run = compile_template(source, {"up": str.upper})
    assert list(run([{"role": "a", "text": "p"}, {"role": "b", "text": "q"}, {"role": "b", "text": "r"}])) == [("xy", False), ("P", True), ("-", False), ("Q", True), ("L", False), ("R", True)]
    for bad in ("{% for m in messages %}", "{{ m.text | open }}", "{% import os %}", "{{ m.__class__() }}", "{{ 'a' 'b' }}"):
        with pytest.raises(TemplateError):
            compile_template(bad, {})


def test_main_text_of_unseen_layouts():
    field = default_field()
    blocks = [(b.main, main) for page in labelled_pages(60, seed=99) for own in [leaf_blocks(page)] for b, main in zip(own, field.decode(own), strict=True)]
    assert sum(a == b for a, b in blocks) / len(blocks) > 0.97
    page = '<body><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  <b>two</b>.<p>Three.<script>no()</script></article><footer>(c) us</footer>'
    assert main_text(page, field) == "A & B One two. Three."
    page = "<body><nav><a href=x>Home</a></nav><article><h1>Areas</h1><p>The area is <math><mi>a</mi><mo>=</mo><msup><mi>r</mi><mn>2</mn></msup></math> here.<p>See <object data=x><param name=y>the drawing</object> too.</article>"
    assert main_text(page, field) == "Areas The area is a=r2 here. See the drawing too."
    assert main_text(None, field) == main_text("", field) == ""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><h1>Title here</h1><svg><path><p>First paragraph of it.</p><p>Second one.</p></article>", "Title here First paragraph of it. Second one."),
        ("<article><h1>Title here</h1><p>See <svg><text>no</text></svg> this.</p><svg><path><p>And that.</p></article><footer><svg><g/></svg>x</footer>", "Title here See this. And that."),
        ("<head><title>T</title><body><article><h1>Title here</h1><noscript><p>First paragraph of it.</p></article>", "Title here First paragraph of it."),
        ("<article><h1>Title here</h1><ul><li>One<ul><li>Two<li>Three</ul>Four<li>Five</ul><p>Last one.</p></article><nav><ul><li><a href=x>Home</a></ul></nav>", "Title here One Two Three Four Five Last one."),
        ("<article><h1>Title here</h1><table><tr><td>One<table><tr><td>Two</table>Three<td>Four</table><p>Last one.</p></article>", "Title here One Two Three Four Last one."),
        ("<article><h1>Title here</h1><p>First paragraph of it.<div class=comments><p>I agree.<p>Me too.</div><p>Last one.</article>", "Title here First paragraph of it. Last one."),
        ("<div class=box><a href=a>Home</a> <a href=b>News</a></div><div class=wrap><h1>Title here</h1><p>The first paragraph of the text.</p><p>And the second one, which is longer.</p></div><div class=row>© 2020 Some Site. All rights reserved.</div>", "Title here The first paragraph of the text. And the second one, which is longer."),
    ],
)
def test_main_text_of_careless_markup(page, text):
    assert main_text(page, default_field()) == text


def test_main_text_of_a_table_of_pages(spark):
    long = " ".join(["word"] * 200_000)
    rows = [(1, f"<article><h1>A</h1><p>{long}.</p></article>", "x"), (2, None, "y"), (2, "", None), (None, "<nav><a href=x>Home</a></nav>", "z")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = pages.select("page_id", extract_text(F.col("html")).alias("main"))
    assert sorted((r.page_id or 0, r.main) for r in got.collect()) == [(0, ""), (1, f"A {long}."), (2, ""), (2, "")]
    assert pages.limit(0).select(extract_text(F.col("html"))).count() == 0


def test_only_the_chosen_languages_stay(spark):
    rng = random.Random(8)
    alphabets = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, _text(rng, 40, alphabets[lang]), None if i % 9 == 0 else lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30)]
    rows += [(100, _text(rng, 40, "xyz"), "rare"), (101, _text(rng, 40, "abcde"), "bb"), (102, None, "aa"), (103, "123", "aa")]  # 101 has a wrong label
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    in_aa = {i for i, lang in enumerate(["aa", "bb", "cc"] * 30) if lang == "aa"} | {101}
    assert {r.doc_id for r in keep_languages(documents, ["aa"]).collect()} == in_aa
    assert {r.doc_id for r in keep_languages(documents, least_share=0.1).collect()} == set(range(90)) | {101}
    assert {r.doc_id for r in keep_languages(documents.drop("lang")).collect()} == set(range(90)) | {100, 101}


def test_contaminated_documents_go_whatever_their_columns_are_called(spark):
    passage = " ".join(f"word{i}x" for i in range(12))
    documents = spark.createDataFrame([(1, passage, 5, "x"), (2, "something else", 6, "y")], "doc_id long, text string, bad_id long, bad_hash string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [tuple(r) for r in drop_contaminated(documents, benchmark).collect()] == [(2, "something else", 6, "y")]


def _repeated_lines(texts, min_words):
    """Lines that are in a copy of a long enough run which follows its first copy without overlapping it."""
    places = {}
    for d, lines in enumerate(texts):
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                if sum(len(line.split()) for line in lines[start:end]) >= min_words:
                    places.setdefault(tuple(lines[start:end]), []).append((d, start))
    gone = set()
    for run, ((d0, start0), *later) in places.items():
        gone |= {(d, start + i) for d, start in later if d != d0 or start >= start0 + len(run) for i in range(len(run))}
    return gone


@pytest.mark.parametrize("seed", range(3))
def test_repeated_line_runs_equal_a_search_for_all_runs(spark, seed):
    rng = random.Random(seed)
    texts = [[rng.choice(["a", "b b", "c c c", "a"]) for _ in range(rng.randint(1, 14))] for _ in range(12)] + [["d d"] * 9]
    documents = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(texts)], "doc_id long, text string")
    got = {(r.doc_id, line) for r in repeated_lines(documents, 5).collect() for line in r.lines}
    assert got == _repeated_lines(texts, 5)
