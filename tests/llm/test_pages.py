"""Archives, page text and token trees on small made-up input."""

import html
import io
import os
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import archives
from eventide.llm.page_text import main_text
from eventide.llm.token_trees import TokenTree, encoding_of

PAGES = [(2, "http://a/1", "<p>same</p>"), (1, "http://a/2", "<p>same</p>"), (3, None, None), (4, "http://a/4", ""), (5, "u", "é" * 10), (5, "u", "é" * 10), (None, "v", "<p>same</p>")]


def test_archives_return_what_was_written(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = archives.read_archives(archives.write_archives(pages)).collect()
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    assert found == [(0, 11, "revisit", 1), (1, 11, "response", None), (2, 11, "revisit", 1), (3, 0, "response", None), (4, 0, "revisit", 3), (5, 20, "response", None), (5, 20, "response", None)]
    assert {bytes(r.payload) for r in rows if r.payload is not None} == {b"<p>same</p>", b"", "é".encode() * 10}
    assert all(r.payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" for r in rows if r.page_id in (3, 4))
    assert archives.read_archives(archives.write_archives(pages.limit(0))).count() == 0


def test_records_are_read_by_many_tasks(spark, monkeypatch):
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(CAST(id AS STRING), 256), 9) AS html").repartition(6)
    paths = archives.write_archives(pages)
    monkeypatch.setattr(archives, "TASK_BYTES", 1_000)
    records = archives.read_archives(paths)
    tasks = records.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 1 and sum(r["count"] for r in tasks) == 300


@pytest.mark.parametrize("streamed", [False, True])
def test_directory_of_zip_files(streamed):
    class Stream(io.RawIOBase):
        def __init__(self):
            self.data = bytearray()

        def writable(self):
            return True

        def write(self, data):
            self.data += data
            return len(data)

    out = Stream() if streamed else io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        with archive.open("a/ü", "w", force_zip64=True) as member:
            member.write(b"first")
        archive.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        archive.writestr("b", b"second")
        archive.comment = b"a comment"
    data = bytes(out.data) if streamed else out.getvalue()
    found = archives.stored_members(pa.BufferReader(data))
    assert {name: data[at : at + n] for name, (at, n) in found.items()} == {"a/ü": b"first", "b": b"second"}


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies on this page to make it better for you.</div>
      <article><h1>Head &amp; line</h1><p>Some <b>bold</b>\n text.<br>More.<p>Next&nbsp;one<div class="ad">Buy this now</div>
      <form>Your name <input></form><p>Last.</p><section id="comments"><p>I do not agree with any of this, said a reader.</p></section></article>
      <aside><p>Elsewhere there are other things to read about.</p></aside><footer>&copy; us</footer><!-- <p>no</p>"""
    assert main_text(page) == "Head & line\n\nSome bold text. More.\n\nNext one\n\nLast."
    assert main_text(None) == main_text("") == main_text("<nav><a>x</a></nav>") == ""
    plain = "<body><ul><li><a>One</a><li><a>Two</a></ul><p>" + "word " * 60 + "</p><p>" + "more " * 50 + "</p></body>"
    assert main_text(plain) == ("word " * 60).strip() + "\n\n" + ("more " * 50).strip()


WORDS = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize("page, text", [
    (f"<article><div class='overflow-hidden'><p>{WORDS}</p></div></article>", WORDS),
    (f"<main><div class='no-sidebar'><p>{WORDS}</p></div></main>", WORDS),
    (f"<form action=/><input type=hidden><article><p>{WORDS}</p><form><p>Your mail</form></article></form>", WORDS),
    (f"<article><a name=top><h1>Title</h1><p>{WORDS}</p></article>", f"Title\n\n{WORDS}"),
    (f"<article><header class='entry-header'><h1>Title</h1></header><p>{WORDS}</p></article>", f"Title\n\n{WORDS}"),
    (f"<article><h2 class='section-header'>Part</h2><p>{WORDS}</p></article>", f"Part\n\n{WORDS}"),
    (f"<article><p>{WORDS}</p><p><a href=/x>All of it is one link</a></p></article>", f"{WORDS}\n\nAll of it is one link"),
    (f"<article><p>{WORDS}<p hidden>no</p><p style='display: none'>no</p><p data-x='hidden'>yes</p></article>", f"{WORDS}\n\nyes"),
    (f"<header>Site</header><div class='site-header'>Site</div><article><p>{WORDS}</p></article>", WORDS),
    (f"<form><p>{WORDS}</p><p>{WORDS}</p></form>", f"{WORDS}\n\n{WORDS}"),
])
def test_articles_in_common_markup(page, text):
    assert main_text(f"<body>{page}</body>") == text


def test_generated_pages_give_their_article():
    """Made-up articles among everything that doesn't belong to one, in any order."""
    pick = random.Random(6)
    beside = [
        "<nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>", "<aside><p>Elsewhere people read this.</p></aside>",
        "<div class='ad-slot top'>Buy one now</div>", "<div id=cookie_consent><p>We use cookies here.</p></div>", "<script>if (a<b) x('<p>')</script>",
        "<footer><p>All rights</p></footer>", "<form><label>Mail</label><button>Send</button></form>", "<!-- <p>old</p> -->",
        "<section class='comments'><article><p>I disagree with this, said a reader.</p></article></section>", "<style>p { color: red }</style>",
    ]
    for _ in range(200):
        texts = [" ".join(pick.choices(["ab", "c&d", "é", "x<y", "“z”"], k=pick.randrange(1, 90))) for _ in range(pick.randrange(1, 9))]
        inner = "".join(
            pick.choice(["<p>{}</p>", "<p class=lead>{}", "<ul><li>{}</ul>", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<p><b>{}</b></p>"]).format(html.escape(t))
            + pick.choice(["", "", pick.choice(beside)])
            for t in texts
        )
        around = [pick.choice(beside) for _ in range(4)]
        assert main_text(f"<html><body>{''.join(around[:2])}<article>{inner}</article>{''.join(around[2:])}</body></html>") == "\n\n".join(texts)


def test_main_text_beside_articles_of_readers():
    # A made-up page whose only article elements are comments.
    text = "<div class='entry-content'><p>" + "word " * 60 + "</p><p>" + "more " * 50 + "</p></div>"
    comments = "<div id='comments'><article><p>I do not agree with any of this, said a reader.</p></article></div>"
    assert main_text(f"<body>{text}{comments}</body>") == ("word " * 60).strip() + "\n\n" + ("more " * 50).strip()


def test_token_trees_follow_edits():
    encoding, rng = encoding_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), random.Random(3)
    for text in ["", " ", "a b", "it's  a\n\n test " * 300, "x" * 2_000, "ä ö 12 " * 400]:
        tree = TokenTree(text, encoding)
        assert tree.tokens == len(encoding.encode_ordinary(text))
        for _ in range(25):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 5, 300]))
            new = rng.choice(["", " ", "  ", "\n", "'s", "word", " two words", "long text " * 60])
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.tokens == len(encoding.encode_ordinary(text))
    tree = TokenTree("some words here " * 5_000, encoding)
    tree.encoded_chars = 0
    tree.replace(40_000, 40_004, "else")
    assert tree.encoded_chars < 2_000
