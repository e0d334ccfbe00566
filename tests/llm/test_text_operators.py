"""Operators on single texts against brute-force readings of small, made-up rows."""

import collections
import random
import re
import subprocess
import sys
import time

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from saldo.llm import fingerprints, language_id, pii, quality_rules, repeats, templates

WORDS = "the of and to in is that for with on as by at from this are be was which or an it not".split()
# Made-up texts, among them NULL, empty, blank, repeated and very long ones.
ODD = [None, "", " \n\t ", "one", "a b c d e f g h " * 3, "x\nx\n\nx\n \n", "##| *$%&<>", "word " * 30_000, "é ü ß", "it is\r\nit is"]
SCHEMA = "doc_id long, text string, words int"


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(("", "s", "er", "ing")) for _ in range(n))


def _frame(spark, texts):
    # The extra column has the name of one that the operators make themselves.
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)


def _statistics(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = collections.defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_text_statistics(spark):
    texts = ODD + [_prose(random.Random(i), 300) + " a b c d e f g h i" * (i % 3) for i in range(20)]
    rows = quality_rules.text_statistics(_frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {i: _statistics(t) for i, t in enumerate(texts)}


def test_quality_rules_learn_from_labels(spark):
    rng = random.Random(1)
    texts = [_prose(rng, 60) if i % 4 else _prose(rng, 60).replace(" ", "### ") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality_rules.judge(_frame(spark, texts), labels).collect()}
    assert [i for i in range(400) if rows[i]["kept"] != (i % 4 > 0)] == []
    assert rows[400]["base_failed"] and not rows[401]["kept"] and len(rows) == 402


def _labelled(spark, rows):
    """Rows of made-up statistics: those given, all others 0."""
    names = list(quality_rules.FEATURES)
    full = [(i, bad, *[float(given.get(n, 0)) for n in names]) for i, (bad, given) in enumerate(rows)]
    return spark.createDataFrame(full, "doc_id long, bad long, " + ", ".join(f"{n} double" for n in names))


def test_quality_rules_find_rare_junk(spark):
    # One row in 50 is bad, and only they have symbols.
    frame = _labelled(spark, [(int(i % 50 == 0), {"symbol_share": (i % 50 == 0) * (0.1 + i / 1e5)}) for i in range(3_000)])
    caught = frame.where(quality_rules.first_rule(quality_rules.learn_rules(frame)).isNotNull())
    assert caught.where("bad = 1").count() == 60 and caught.count() == 60


def test_quality_rules_go_on_after_a_refused_rule(spark):
    # Many marks go with 70% of the bad rows but are too often good; upper case is always bad.
    rows = [(int(i % 10 < 7), {"mark_share": 1}) for i in range(600)] + [(1, {"upper_share": 1})] * 60 + [(0, {})] * 1_500
    frame = _labelled(spark, rows)
    caught = frame.where(quality_rules.first_rule(quality_rules.learn_rules(frame)).isNotNull())
    assert caught.count() == 60 and caught.where("upper_share = 1").count() == 60


def test_quality_rules_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["kept"] for r in quality_rules.judge(_frame(spark, [_prose(random.Random(2), 50)]), none).collect()] == [True]
    assert quality_rules.judge(_frame(spark, []), none).count() == 0


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    unseen = language_id.held_out(F.col("doc_id"))
    profiles = language_id.learn_profiles(docs.where(~unseen), "text", "lang", "doc_id")
    found = docs.where(unseen).select("lang", language_id.language(F.col("text"), profiles).alias("f")).select("lang", "f.*").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([(1, "the house and the dog", "en"), (2, "das Haus und der Hund", "de"), (3, "x", None)], "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(labelled, "text", "lang", "doc_id")
    texts = [None, "", "12 !", "THE dog and the house", "der Hund", "і", "漢字"]
    rows = _frame(spark, texts).select(language_id.language(F.col("text"), profiles).alias("f")).select("f.*").collect()
    assert [r["lang_pred"] for r in rows[:5]] == ["und", "und", "und", "en", "de"]
    assert {r["lang_pred"] for r in rows[5:]} <= {"en", "de"}
    assert language_id.learn_profiles(labelled.limit(0), "text", "lang", "doc_id") == {}
    assert _frame(spark, ["a"]).select(language_id.language(F.col("text"), {})["lang_pred"]).first()[0] == "und"


def _similarity(a, b):
    """Generalised Jaccard similarity of two texts' five-word runs."""
    one, two = (collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split()))
    return sum((one & two).values()) / sum((one | two).values())


def test_fingerprints_estimate_weighted_similarity(spark):
    rng = random.Random(3)
    pairs = []
    for i in range(60):
        words = _prose(rng, 200).split()
        # Repeated parts give terms weights above 1.
        a = words + words[:60] * (i % 3)
        pairs.append((" ".join(a), " ".join(a[: len(a) * (i % 10) // 10] + _prose(rng, 80).split() + words[:40])))
    both = spark.createDataFrame(pairs, "a string, b string").select("a", "b", fingerprints.fingerprint(F.col("a"), 256).alias("x"), fingerprints.fingerprint(F.col("b"), 256).alias("y"))
    rows = both.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y"), 256).alias("s")).collect()
    errors = [r["s"] - _similarity(r["a"], r["b"]) for r in rows]
    assert abs(np.mean(errors)) < 0.02 and max(map(abs, errors)) < 0.15


def test_fingerprints_of_odd_texts(spark):
    rows = _frame(spark, ODD + ["one", " one\n"]).select(fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    assert len({r["f"] for r in rows[:3]}) == 1 and rows[3]["f"] == rows[-1]["f"] == rows[-2]["f"] != rows[0]["f"]
    assert {len(r["f"]) for r in rows} == {256}


def _repeated(texts, size):
    places, out = collections.defaultdict(set), set()
    found = {i: list(re.finditer(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}
    for i, m in found.items():
        for k in range(len(m) - size + 1):
            places[tuple(x[0] for x in m[k : k + size])].add(i)
    for i, m in found.items():
        spans = []
        for k in range(len(m) - size + 1):
            if len(places[tuple(x[0] for x in m[k : k + size])]) > 1:
                if spans and m[k].start() <= spans[-1][1]:
                    spans[-1][1] = m[k + size - 1].end()
                else:
                    spans.append([m[k].start(), m[k + size - 1].end()])
        out |= {(i, a, b) for a, b in spans}
    return out


@pytest.mark.parametrize("size", [10, 50])
def test_repeated_passages(spark, size):
    rng = random.Random(size)
    shared = [_prose(rng, n) for n in (size - 1, size, size + 1, 3 * size)]
    texts = ODD + [_prose(rng, rng.randint(0, 90)) + " é " + rng.choice(shared) + "\n" + _prose(rng, rng.randint(0, 90)) for _ in range(60)]
    texts += [texts[-1], "word " * 200]
    got = {(r["doc_id"], r["start"], r["end"]) for r in repeats.repeated_passages(_frame(spark, texts), passage_words=size).collect()}
    assert got == _repeated(texts, size)
    assert repeats.repeated_passages(_frame(spark, []), passage_words=size).count() == 0


def test_personal_data(spark):
    # Made-up addresses and numbers in documentation ranges.
    texts = [None, "", "write to a.b@mail.example.com. or @x or a@b", "host 192.0.2.10, 1.2.3.400 and 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+1 (040) 555-0123, call (040) 555-0199", "9" * 50_000, "a" * 50_000 + "@"]
    rows = pii.personal_data(_frame(spark, texts)).select("doc_id", pii.span_text(F.col("base")).alias("base"), pii.span_text(F.col("spans")).alias("spans")).collect()
    got = {r["doc_id"]: r["base"] for r in rows}
    assert got == {0: "", 1: "", 2: "email:9:29", 3: "ip:5:15,ip:31:38,ip:39:46", 4: "card:5:24", 5: "phone:0:17", 6: "", 7: ""}
    assert all(set(r["base"].split(",")) <= set(r["spans"].split(",")) for r in rows)
    found = pii.personal_data(_frame(spark, texts[:5]), keep=["doc_id", "text"])
    masked = {r["doc_id"]: r["t"] for r in found.select("doc_id", pii.redact(F.col("text"), F.col("base")).alias("t")).collect()}
    assert masked[0] is None and masked[2] == "write to [EMAIL]. or @x or a@b" and masked[4] == "card [CARD] or 4111 1111 1111 1112"
    assert pii.personal_data(_frame(spark, [])).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>{}
<aside>More</aside><form>Mail <input></form><footer>&copy; x</footer></body></html>"""


def test_main_text(spark):
    article = '<article><h1>A &amp; B</h1><p><b>One<br>two\n three<p>Four<div class="ad">Buy</div><section id="comments"><p>Nice</section></article>'
    plain = "<div class=story><p>Number {0}.</p><p>More of {0}</p></div><div>Follow us</div>"
    pages = [("http://a.example/1", PAGE.format(article)), ("http://a.example/2", None), ("http://a.example/3", ""), (None, "<p>Loose text")]
    pages += [(f"http://b.example/{i}", PAGE.format(plain.format(i))) for i in range(6)]
    frame = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    got = {r["page_id"]: r["text"] for r in templates.main_text(frame).collect()}
    assert got == {0: "A & B\n\nOne two three\n\nFour", 1: "", 2: "", 3: "Loose text"} | {4 + i: f"Number {i}.\n\nMore of {i}" for i in range(6)}
    assert templates.main_text(frame.limit(0)).count() == 0


def test_wrappers_with_telling_names_keep_their_article():
    story = "<p>A story of some length.</p><p>It goes on.</p>"
    wrappers = ['<body class="has-sidebar">{}', '<div class="overflow-hidden">{}</div>', "<form>{}</form>", '<div class="page search">{}</div>']
    wrappers += ['<div style="overflow:hidden">{}</div>', '<div aria-hidden="false" data-class="ad">{}</div>']
    for wrapper in wrappers:
        for inner in (story, f"<article>{story}</article>"):
            page = wrapper.format(f'<nav><a href="/">Home</a></nav>{inner}<div class="ad">Buy</div><p hidden>No</p>')
            assert templates.page_text(page) == "A story of some length.\n\nIt goes on.", page
    cards = "".join(f'<div class="card promo"><article>Part {i}</article></div>' for i in range(3))
    assert templates.page_text(cards) == "Part 0\n\nPart 1\n\nPart 2"


def _texts(spark, pages):
    frame = spark.createDataFrame([(i, f"http://{h}.example/{i}", page) for i, (h, page) in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in templates.main_text(frame).orderBy("page_id").collect()]


def test_template_decides_by_whole_classes(spark):
    shared = '<article><p>Story {0} is told here.</p><ul><li><a href="/s">Send to a friend</a></li></ul></article>'
    notice, story = "<div>Same words</div>", "<section>Story {0}</section>"
    pages = [("a", shared.format(i)) for i in range(6)]
    # These two elements change places, so they are no template.
    pages += [("b", (notice + story if i % 2 else story + notice).format(i)) for i in range(6)]
    swapped = [f"Same words\n\nStory {i}" if i % 2 else f"Story {i}\n\nSame words" for i in range(6)]
    assert _texts(spark, pages) == [f"Story {i} is told here." for i in range(6)] + swapped


def test_constant_text_is_judged_on_distinct_pages(spark):
    page = "<div>Story {}</div><section>Same words</section>"
    copies = [("a", page.format(0))] * 6
    assert _texts(spark, copies + [("b", page.format(i)) for i in range(2)]) == ["Story 0\n\nSame words"] * 6 + ["Story 0", "Story 1"]


@pytest.mark.parametrize("piece", ["<a ", '<a "', "<a \"'", "<div>x ", "<div></p>", "<!", "<p =  \"'>"])
def test_broken_pages_take_linear_time(piece):
    def seconds(length):
        page, start = piece * (length // len(piece)), time.process_time()
        templates.page_text(page)
        return time.process_time() - start

    # Ten times the length would take a hundred times as long if parts of the page were read again and again.
    assert seconds(1_000_000) < 30 * max(seconds(100_000), 0.02)


def test_text_in_deep_elements_is_kept():
    page = "".join(f'<div class="level{i}">word{i} ' for i in range(20_000))
    assert templates.page_text(page).split() == [f"word{i}" for i in range(20_000)]


def test_executors_need_no_package(tmp_path):
    (tmp_path / "function").write_bytes(cloudpickle.dumps(templates.page_text))
    code = "import pickle; print(pickle.load(open('function', 'rb'))('<p class=\"a\">A story</p>'))"
    assert subprocess.run([sys.executable, "-I", "-c", code], cwd=tmp_path, capture_output=True, text=True, check=True).stdout == "A story\n"
