"""Classifiers, search, mixing, digests, archives and pages on made-up rows."""

import gzip
import hashlib
import io
import json
import os
import random
import re
import time
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spclens.llm import jobs
from spclens.llm.archives import read_archives, stored_members, write_archives
from spclens.llm.decontamination import find_benchmark_passages
from spclens.llm.extraction import Page, extract_main_text
from spclens.llm.fingerprints import CLASSES, Digester, compare_with_edits, fit_digester, likeness
from spclens.llm.language import UNKNOWN, fit_languages
from spclens.llm.mixing import mix_sources, mixed
from spclens.llm.quality import fit_quality, statistics


def tables(scale="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_benchmark_passages(spark):
    item = "The quick, brown fox jumps over one lazy dog and sleeps again today"
    docs = [
        (1, f"x {item.upper()}! y", "h"),
        (2, "quick brown fox jumps over one lazy dog", "h"),
        (3, "well: hello-world", None),
        (4, None, "h"),
        (5, "", "h"),
    ]
    benchmark = [("a", item), ("b", "Hello world"), ("c", "..."), ("d", None), (None, "well")]
    got = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string, hits string"),
        spark.createDataFrame(benchmark, "item_id string, text string"),
        block_chars=20,
    )
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()}
    assert found == {1: (15, 13, ["a"]), 2: (8, 0, []), 3: (3, 3, ["b"]), 4: (0, 0, []), 5: (0, 0, [])}


@pytest.mark.parametrize("block_chars", [1_000_000, 200])
def test_benchmark_passages_equal_brute_force(spark, block_chars):
    """Also with a benchmark of many blocks; texts are made up."""
    draw = random.Random(7)
    words = [f"w{k}" for k in range(6)] + ["Été", "a-b"]
    items = [(k, " ".join(draw.choices(words, k=draw.choice([0, 2, 5, 9, 12])))) for k in range(30)]
    docs = [(k, " ".join(draw.choices(words, k=draw.choice([0, 3, 40, 200])))) for k in range(40)]
    docs += [(100 + k, f"x, {text.upper()}! y") for k, text in items] + [(200, None)]

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = {}
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for item, passage in items:
            parts = split(passage)
            size = min(5, len(parts))
            for i in range(len(parts) - size + 1) if size else ():
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == parts[i : i + size]:
                        hit.update(range(j, j + size))
                        found.add(str(item))
        expected[doc] = (len(own), len(hit), sorted(found))
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(rows, benchmark, window=5, block_chars=block_chars).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected


def test_quality_on_held_out_documents(spark):
    labels = jobs.read_table(spark, tables(), "labels")
    rows = jobs.quality_scores(spark, tables()).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows) > 0


def test_quality_of_odd_texts(spark):
    rows = [("some words here", 1), ("OTHER WORDS", 0), (None, 1), ("", None), ("a " * 100_000, 0)]
    df = spark.createDataFrame(rows, "text string, label int")
    df = df.select(statistics(F.col("text")).alias("statistics"), "label")
    scores = [r[0] for r in df.select(fit_quality(df).score(F.col("statistics"))).collect()]
    assert all(0 <= x <= 1 for x in scores)
    assert fit_quality(df.where("false")).score_statistics is not None


def test_languages_on_held_out_documents(spark):
    docs = jobs.read_table(spark, tables(), "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, tables()).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 0


def test_languages_of_other_scripts(spark):
    """Sentences made up for this test."""
    known = {
        "ru": "Сегодня утром мы поехали на рынок, чтобы купить свежий хлеб и молоко. Что вы хотели бы"
              " съесть вечером? Это было очень хорошее время, и все дети играли во дворе.",
        "uk": "Сьогодні вранці ми поїхали на ринок, щоб купити свіжий хліб і молоко. Що ви хотіли б"
              " з'їсти ввечері? Це був дуже гарний час, і всі діти гралися на подвір'ї.",
        "bg": "Тази сутрин отидохме на пазара, за да купим пресен хляб и мляко. Какво бихте искали да"
              " ядете вечерта? Това беше много хубаво време и всички деца играеха на двора.",
        "el": "Σήμερα το πρωί πήγαμε στην αγορά για να αγοράσουμε φρέσκο ψωμί και γάλα. Τι θα θέλατε"
              " να φάτε το βράδυ; Ήταν πολύ ωραίος καιρός και όλα τα παιδιά έπαιζαν στην αυλή.",
    }
    unseen = {
        "ru": "Вечером дети вернулись домой, потому что было уже очень холодно.",
        "uk": "Увечері діти повернулися додому, тому що було вже дуже холодно.",
        "bg": "Вечерта децата се върнаха у дома, защото вече беше много студено.",
        "el": "Το βράδυ τα παιδιά γύρισαν στο σπίτι γιατί έκανε ήδη πολύ κρύο.",
    }
    model = fit_languages(spark.createDataFrame([(t, k) for k, t in known.items()], "text string, lang string"))
    rows = spark.createDataFrame([(t, k) for k, t in unseen.items()], "text string, lang string")
    found = rows.select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert [r.p.lang for r in found] == [r.lang for r in found]


def test_texts_without_letters_have_no_language(spark):
    df = spark.createDataFrame([("abc", "x"), (None, "x"), ("12 !", None)], "text string, lang string")
    found = [r.p for r in df.select(fit_languages(df).predict(F.col("text")).alias("p")).collect()]
    assert [p.lang for p in found] == ["x", UNKNOWN, UNKNOWN]
    assert found[0].score == pytest.approx(1, abs=1e-5)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(k, "word " * (k % 7), "ab c"[k % 3], k) for k in range(3000)]
    rows += [(5000, "one", None, 1), (5001, None, None, 1), (5001, None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(df).collect()
    assert Counter(got) == Counter(mix_sources(df.repartition(7)).collect())
    taken, target = Counter(), {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 3000 else "one"[: 3 * (r.doc_id == 5000)]).split())
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 6 for s in target)
    assert mixed(df).columns == df.columns
    assert mixed(df).count() == sum(r.epochs for r in got)
    assert mix_sources(df.where("false")).collect() == []


def test_mix_takes_documents_in_key_order(spark):
    rows = [(k, "w " * (1 + k * k % 50), "a" if k % 4 else None, 1 + k % 3) for k in range(400)]
    rows += [(1000, "same row", "b", 1)] * 10 + [(1001 + k, "other", "b", 1) for k in range(30)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int")
    draw = F.pmod(F.xxhash64(F.lit(7), "doc_id", "text"), F.lit(1 << 52)) + F.lit(0.5)
    df = df.withColumn("key", -F.log(draw / F.lit(float(1 << 52))) / F.col("weight").cast("double"))
    for slots in (1, 16, 4096):
        got = mix_sources(df, quality=F.col("weight"), seed=7, slots=slots).collect()
        assert len({r.epochs for r in got if r.doc_id == 1000}) == 1
        for source in ("a", "b", None):
            mine = [r for r in got if r.source == source]
            budget = mine[0].target % mine[0].source_size
            whole, sizes, want, so_far = mine[0].target // mine[0].source_size, Counter(), {}, 0
            for r in mine:
                sizes[r.key] += r.size
            for key in sorted(sizes):
                want[key] = whole + (0 < budget >= so_far + sizes[key] / 2)
                so_far += sizes[key]
            assert all(r.epochs == want[r.key] for r in mine), (slots, source)


def test_digests_follow_edits(spark):
    docs = jobs.read_table(spark, tables("sf0.001"), "documents").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    rows = {r.doc_id: r.text or "" for r in docs.collect()}
    got = compare_with_edits(docs).collect()
    order = sorted(rows, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    assert len(got) == len(rows)
    for r in got:
        text, half = rows[r.doc_id], len(rows[r.doc_id]) // 2
        assert r.edited == text[: len(text) - half] + rows[following[r.doc_id]][:half]
    long = [r for r in got if r.n_chars > 1000]
    assert sum(r.near_edited > r.near_next for r in long) >= 0.95 * len(long) > 0
    digester = fit_digester(docs)
    one, two, none = digester.digests(pa.array(["same text " * 50, "same text " * 50, None]))
    assert one.tobytes() == two.tobytes() and not len(none)


def test_digests_of_short_and_longer_texts():
    digester = Digester(tuple(range(CLASSES)))
    text = "".join(hashlib.sha256(bytes([k])).hexdigest() for k in range(40))
    for size in (40, 90, 384, 1000):
        part, longer, other = digester.digests(pa.array([text[100:][:size], text[:2000], text[2000:]]))
        assert likeness(part, longer) > 0.5 > 0.2 > likeness(part, other), size
    texts = ["ab", "ab", "cd", "a" * 500, "é", None, ""]
    same, again, different, repeated, *_, null, empty = digester.digests(pa.array(texts))
    assert same.tobytes() == again.tobytes() and likeness(same, again) == 1 > likeness(same, different)
    assert len(repeated) == 1 and likeness(null, empty) == 1 and likeness(same, empty) == 0


def test_archive_round_trip(spark, tmp_path):
    long = "é" * 600
    rows = [(1, "http://a/1", long), (2, None, long), (3, "u", long), (4, "u", "x"), (5, "u", "x"), (6, "u", None)]
    write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string"),
        str(tmp_path / "out"),
        archive_bytes=500,
    )
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "out")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None),
        4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
    assert bytes(got[3].payload) == long.encode()


def test_archives_of_other_writers(spark, tmp_path):
    """Several WARC files a package, text ids, and a revisit of another package's record."""

    # The records are made up for this test.
    def record(kind, number, block, *more):
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{number}>", *more]
        lines += ["Content-Type: application/http", f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def package(name, index, **files):
        with zipfile.ZipFile(tmp_path / name, "w") as out:
            lines = []
            for file, data in files.items():
                out.writestr(f"archive/{file}.warc", data)
                place = {"offset": "0", "length": str(len(data)), "filename": f"{file}.warc"}
                lines.append(f"com,example)/ 2024 {json.dumps(place)}\n")
            out.writestr(f"indexes/{index}", "".join(lines), zipfile.ZIP_DEFLATED)

    head = b"HTTP/1.1 200 OK\r\n"
    digest = f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hello').hexdigest()}"
    chunks = head + b"Transfer-Encoding: chunked\r\n\r\n2\r\nhe\r\n3\r\nllo\r\n0\r\n\r\n"
    one = gzip.compress(record("response", "a", chunks, digest))
    package("1.wacz", "index.cdx", one=one, two=record("response", "b", head + b"\r\nx"))
    package("2.wacz", "index.cdxj", three=record("revisit", "c", head + b"\r\n", digest))
    sha1 = {text: hashlib.sha1(text).hexdigest() for text in (b"hello", b"x")}
    for open_above in (10**6, 0):
        rows = read_archives(spark, str(tmp_path), open_above).collect()
        got = {r.record_id: (r.payload and bytes(r.payload), r.payload_bytes, r.payload_digest) for r in rows}
        assert len(rows) == 3 and got == {
            "urn:uuid:a": (b"hello", 5, sha1[b"hello"]),
            "urn:uuid:b": (b"x", 1, sha1[b"x"]),
            "urn:uuid:c": (None, 5, sha1[b"hello"]),
        }


def test_archives_over_4_gb(spark, tmp_path):
    """The members stand behind a hole of 5 GB, which takes no disk."""
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\npage\r\n\r\n"
    with open(tmp_path / "large.wacz", "wb") as file:
        file.seek(5_000_000_000)
        with zipfile.ZipFile(file, "w") as out:
            out.writestr("archive/a.warc", record)
            place = {"offset": 0, "length": len(record), "filename": "a.warc"}
            out.writestr("indexes/index.cdxj", f"a 2024 {json.dumps(place)}\n")
    (row,) = read_archives(spark, str(tmp_path)).collect()
    assert bytes(row.payload) == b"page"


def test_zip64_directories():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        with package.open("large", "w", force_zip64=True) as member:
            member.write(b"stored bytes")
        package.writestr("small", "deflated", zipfile.ZIP_DEFLATED)
        for k in range(66_000):
            package.writestr(zipfile.ZipInfo(f"m{k}"), b"")
    data = out.getvalue()
    members = stored_members(lambda at, n: data[at : at + n], len(data))
    large = members["large"]
    assert data[large.start : large.start + large.size] == b"stored bytes"
    assert "small" not in members and len(members) == 66_001


def test_main_text(spark):
    template = "<div class='box'><p>About this site</p></div>"
    pages = [
        (k, f"http://Site.example:80/{k}", f"<body>{template}<div><p>Story {k} &amp; more<p>End</div>", "x")
        for k in range(6)
    ]
    marked = """<body><header>Site</header><main><h1>Title</h1><p>One <b>two</b>
        three<ul><li>a<li>b</ul><div class="comments"><p>Me too</p></div></main><aside>More</aside>"""
    pages += [(10, None, marked, None), (11, "http://b/", None, ""), (12, "c", "", ""), (13, "d", "a < b", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, template string")
    got = {r.page_id: r.main_text for r in extract_main_text(df).collect()}
    assert [got[k] for k in range(6)] == [f"Story {k} & more\nEnd" for k in range(6)]
    assert [got[k] for k in (10, 11, 12, 13)] == ["Title\nOne two three\na\nb", "", "", "a < b"]


def test_site_templates(spark):
    """Copies of one article keep its boxes; a notice on few pages of a large site goes."""
    copy = "<body><script>view(%d)</script><div><p>An article</p><ul><li>One</li></ul></div></body>"
    pages = [(k, "http://copies.example/", copy % k) for k in range(8)]
    notice = "<div class='x'><p>Please note</p></div>"
    table = "<table><tr><th>Name<th>Size</tr><tr><td>%d</table>"
    for k in range(10, 60):
        box = notice if k < 16 else ""
        body = f"<body>{box}<div><h2>Results</h2></div><p>Story {k}</p>{table % k}</body>"
        pages.append((k, "http://large.example/", body))
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(df).collect()}
    assert {got[k] for k in range(8)} == {"An article\nOne"}
    for k in range(10, 60):
        assert got[k] == f"Results\nStory {k}\nName\nSize\n{k}"


def test_names_of_article_text_and_page_furniture():
    kept = [
        '<h2 id="related-work">1</h2>', '<section id="search"><p>2</p></section>',
        '<p class="share-price">3</p>', '<div data-id="ad-7">4</div>',
        '<p title="a class=ad">5</p>', '<p class="notice">6</p>',
        '<div id="social" class="section level2">7</div>', '<pre><i class="comment">8</i></pre>',
    ]
    dropped = [
        '<div class="related-posts">a</div>', '<div class="x ad-7">b</div>', "<p class=ads>c</p>",
        '<div id="comments">d</div>', '<div role="navigation">e</div>', '<div class="shareButtons">f</div>',
        '<div class="notice">g</div>', '<ol class="commentlist"><li>h</ol>', '<div id="disqus_thread">i</div>',
        '<section id="comments">j</section>', '<div class="user-comments">k</div>', '<div class="alert">l</div>',
        '<div class="search">m</div>', '<ul><li><div class="comment">n</div></ul>',
    ]
    body = "".join(kept + dropped)
    assert Page(f"<main>{body}</main>").text().split() == list("12345678")
    assert Page(f"<body>{body}</body>").text().split() == list("12345678")


def test_teasers_are_not_the_article():
    page = "<body><div><p>The long text of the page itself.</p></div><article><p>Teaser</p></article>"
    assert Page(page).text() == "The long text of the page itself.\nTeaser"


def test_broken_markup_is_no_text():
    cases = {
        '<p>a <a href="x>link</a> b <i class="y">c</i></p>': "a link b c",
        '<p>a <a title="1 > 0" href=\'<b>\'>link</a>': "a link",
        "<p>a <a href='x": "a", "<p>1 < 2 and 3<4</p>": "1 < 2 and 3<4",
        '<p title="it\'s">d</p><!-- <p>e</p>': "d", "<p>x</i>y</p>": "xy",
    }
    assert {html: Page(html).text() for html in cases} == cases


@pytest.mark.parametrize("html", [
    "<a " * 350_000, '<a href="x>y ' * 80_000, "<div>t" * 100_000, "<b>" * 100_000 + "<p>t</p></i>" * 50_000,
    "<div>" * 100_000 + "t" + "</div>" * 100_000, "<" * 1_000_000,
])
def test_long_broken_pages_take_seconds(html):
    start = time.monotonic()
    page = Page(html)
    page.boxes(), page.text({1})
    assert time.monotonic() - start < 10
