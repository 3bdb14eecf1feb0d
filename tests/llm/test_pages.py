import io
import time

import pytest

from cabmeter.llm import main_text, warc
from cabmeter.llm.html_blocks import blocks
from cabmeter.llm.labelled_pages import labelled_pages


@pytest.fixture(scope="module")
def model():
    return main_text.MainTextModel(labelled_pages())


def test_blocks():
    cut = blocks('<p title="a>b">a &amp; b&nbsp; c<br>d<p>e<ul><li>x<li><a href=y>y</a></ul><script>if (a<b) "</p>"</script><!-- no -->tail <')
    assert [b.text for b in cut] == ["a & b c d", "e", "x", "y", "tail <"]
    assert [b.linked for b in cut] == [0, 0, 0, 1, 0]
    assert blocks(None) == blocks("") == blocks("<title>open") == []


def test_stray_quotes_and_short_comments():
    def texts(html):
        return [b.text for b in blocks(html)]

    assert texts("<p>it</p><a href=x'>q</a><p>don't</p><p>z</p>") == ["it", "q", "don't", "z"]
    assert texts("<p>a</p><!--><p>b</p><!---><p>c</p><!-- no > --><p>d</p>") == ["a", "b", "c", "d"]
    assert texts("""<p class = 'a>b'>1<p title="c'>2<p id=x"y'>3<p "'>4<p a=b=">5""") == ["1", "3", "4", "5"]
    assert texts('<p title="open>1</p><p>2') == ["1", "2"]


def test_unclosed_elements_take_no_longer(model):
    began = time.monotonic()
    html = "".join(f'<div class="a b{i % 7}">x{i}</section>' for i in range(60_000))
    cut = blocks(html)
    assert len(cut) == 60_000 and set(cut[-1].marks) == {"a", "b"}
    assert len(model.labels(cut)) == 60_000
    assert time.monotonic() - began < 20


def test_held_out_pages(model):
    wrong = total = 0
    for html, main in labelled_pages(100, seed=11):
        cut = blocks(html)
        wrong += sum(label != (b.text in main) for b, label in zip(cut, model.labels(cut)))
        total += len(cut)
    assert wrong < 0.02 * total


def test_main_texts(spark, model):
    # A made-up page with everything around an article that sites put there.
    page = (
        "<html><head><title>t</title><style>p{}</style></head><body><header><p>Site name</p></header><nav><a href=#>Home</a></nav>"
        '<div class="cookie-notice"><p>We use cookies to make this site work.</p></div>'
        "<article><h1>A &lt;title&gt;</h1><p>First  long\nparagraph with some words.</p><p>No.</p>"
        '<div class="ad">Buy this now.</div><p>Last paragraph of the article.</p></article>'
        '<aside><p>Read this as well.</p></aside><section class="comments"><p>I do not agree with this at all. It is wrong.</p></section>'
        "<form><p>Write to us.</p></form><footer>© 2020 Site name</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, page, "x"), (2, None, None), (3, "", "x")], "page_id long, html string, main_text string")
    found = {r["row"]["page_id"]: r["main_text"] for r in main_text.main_texts(pages, model=model).collect()}
    assert found[1] == "A <title>\n\nFirst long paragraph with some words.\n\nNo.\n\nLast paragraph of the article."
    assert found[2] == found[3] == ""


def test_archives_round_trip(spark):
    rows = [(3, "u v", "same é"), (1, None, "same é"), (2, "w", "other\r\n\r\n"), (5, "x", None), (4, "x", ""), (None, "y", "same é"), (7, "z", "q" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = warc.archive_folder(pages)
    found = {r["record_id"]: r for r in warc.read_archives(warc.write_archives(pages, folder), folder).collect()}
    assert len(found) == len(rows) and all(r["verified"] for r in found.values())
    for page_id, _, html in rows:
        row, payload = found[f"urn:page:{page_id if page_id is not None else 'null'}"], (html or "").encode()
        first = {3: 1, None: 1, 5: 4}.get(page_id)
        assert row["refers_to"] == (first and f"urn:page:{first}")
        assert row["payload"] == (None if first else payload)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest(payload))
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_damaged_archives():
    good = warc.record("urn:page:1", "u", b"payload", None, "2020-01-01T00:00:00Z")
    assert [r["payload"] for r in warc.read_records(io.BytesIO(good + good))] == [b"payload"] * 2
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(good + good[:-20])))
    packed = warc.zlib.compress(warc.zlib.decompress(good, 31).replace(b"\r\npayload\r\n", b"\r\npayl0ad\r\n"), wbits=31)
    assert [r["verified"] for r in warc.read_records(io.BytesIO(packed))] == [False]


def test_archive_folders_on_s3(monkeypatch):
    asked = []
    monkeypatch.setattr(warc, "FileSystem", type("Recorder", (), {"from_uri": staticmethod(asked.append)}))
    for folder in ("s3a://bucket/x", "s3://bucket/x", "file:///x"):
        warc.file_system(folder)
    assert asked == ["s3://bucket/x", "s3://bucket/x", "file:///x"]


def test_pages_with_text_ids(spark):
    pages = spark.createDataFrame([("p-2", "u", "same"), ("p-1", "v", "same")], "page_id string, url string, html string")
    folder = warc.archive_folder(pages)
    found = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert {r["record_id"]: r["refers_to"] for r in found} == {"urn:page:p-1": None, "urn:page:p-2": "urn:page:p-1"}
