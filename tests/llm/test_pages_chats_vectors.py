import hashlib
import io
import random
import time
import zipfile

import numpy as np
import pyarrow as pa
import pytest

from ratingflow.llm.chat import escape, format_conversations, inst_template, read_inst, turn_spans, unescape
from ratingflow.llm.html_text import main_text
from ratingflow.llm.vectors import near_duplicate_vectors
from ratingflow.llm.warc import read_packages, stored_members, write_packages

PARTS = ["</s>", "[INST]", "[/INST]", "\\", "<s>", "a", "\n", " ", "[TURN x]", "[/TURN]", "<", "/s>", "[", "]"]


def test_chat_turns_are_read_back_and_located():
    rng = random.Random(2)  # made-up turns, full of the template's own marks
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "to]\nol"]),
                  "".join(rng.choice(PARTS) for _ in range(rng.randrange(6)))) for _ in range(rng.randrange(5))]
        output, spans, rewritten = turn_spans(turns, inst_template, escape)
        assert read_inst(output) == turns and rewritten is None
        assert [unescape(output[a:b]) for _, _, a, b in spans] == [text for _, text in turns]


def test_a_template_that_rewrites_history_is_reported():
    only_last = lambda turns: "".join(f"<{r}>" for r, _ in turns[:-1]) + "".join(t for _, t in turns[-1:])
    output, spans, rewritten = turn_spans([("user", "hi"), ("assistant", "ho")], only_last, str)
    assert rewritten == 1 and len(spans) == 1 and output == "<user>ho"


def test_conversations_with_nulls_and_repeated_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: read_inst(r.formatted) for r in format_conversations(df).collect()}
    assert got == {1: [("user", "a"), ("user", "a"), ("assistant", "b")], None: [("", "")]}
    assert format_conversations(df.limit(0)).count() == 0


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies and say so at length, at great length indeed.</div>
      <article><h1>Head &amp; line</h1><p>First  <b>bold</b> text<br>goes on.<aside>See also</aside><p>Yes.</p>
      <script>var a = "</p><p>no</p>";</script><form>Name</form><p>Last one.</p>
      <section id="comments"><p>Great article, I read all of it twice.</p></section></article>
      <div id=sidebar><p>More of the same</p></div><footer>&copy; us</footer></body></html>"""
    want = "Head & line\n\nFirst bold text goes on.\n\nYes.\n\nLast one."
    assert main_text(page) == want
    assert main_text(page.replace("article>", "div>")) == want
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text("plain words") == "plain words"


def test_main_text_inside_elements_that_are_else_left_out():
    body = "<h1>Head</h1><p>The first paragraph of the page.</p><p>And the second one.</p>"
    want = "Head\n\nThe first paragraph of the page.\n\nAnd the second one."
    for start, end in [("<form action=a>", "</form>"), ("<div class='no-sidebar x'>", "</div>"),
                       ("<div class=has-header>", "</div>"), ("<div id=search>", "</div>"),
                       ("<form><div class=modal>", "</div></form>")]:
        for page in (body, f"<article>{body}</article>", f"{body}<div class=ad>Buy</div>"):
            assert main_text(f"<body><nav>Home</nav>{start}{page}{end}<footer>Us</footer></body>") == want
    comments = "<div id=comments>" + "<article>I have read all of it twice.</article>" * 9 + "</div>"
    assert main_text(f"<form>{body}{comments}</form>") == main_text(body + comments) == want
    assert main_text(f"<div><p class=ad>Buy{body}</div>") == want
    assert main_text("<ul><li class=ad>Buy<li>One<li>Two</ul>") == "One\n\nTwo"


def test_long_adverts_forms_and_comments_are_left_out():
    body, long = "<h1>Head</h1><p>Short text.</p>", "Made-up text that goes on and on. " * 40
    for start, end in [("<div class=ad>", "</div>"), ("<form>", "</form>"), ("<div id=sidebar>", "</div>"), ("<aside>", "</aside>"),
                       ("<article class=comment>", "</article>"), ("<div class='ad'/>", "</div>"), ("<div class=newsletter><h1>Buy</h1>", "</div>")]:
        for page in (body, f"<article>{body}</article>"):
            assert main_text(f"<body>{page}{start}<p>{long}</p>{end}</body>") == "Head\n\nShort text.", start


def test_surge_and_dive_part_text_from_unmarked_menus():
    menu = "<ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(7)) + "</ul>"
    text = "<h1><a href=/>Head</a></h1><p>First, with <a href=x>a link</a>.</p><p><a href=y>A line that is a link</a></p><p>Last.</p>"
    want = "Head\n\nFirst, with a link.\n\nA line that is a link\n\nLast."
    assert main_text(f"<div>{menu}</div>{text}<div>{menu}</div>") == want
    assert main_text(menu) == ""


@pytest.mark.parametrize("markup", ["<a ", "<div class='", "</", "<div>", "<form>", "</p>", "<p><b>", "<li>", "<div></i>", "<!-", '<a "', "<h1><p>"])
def test_a_megabyte_of_broken_markup_takes_little_time(markup):
    start = time.process_time()
    main_text("<p>Text</p>" + markup * (1_000_000 // len(markup)))
    assert time.process_time() - start < 10


def test_warc_packages_round_trip(spark, out_dir):
    long, longer = "é" * 600, "x" * 5000
    pages = [(1, "http://a/", long), (2, None, long), (5, "http://b/\r\n", long), (3, "c", "short"), (4, "c", "short"),
             (6, "d", None), (7, "e", ""), (8, "f", longer), (None, "g", longer)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    write_packages(df, f"{out_dir}/packages")
    got = {r.page: r for r in read_packages(spark, f"{out_dir}/packages").collect()}
    assert len(got) == len(pages)
    for i, _, html in pages:
        data = (html or "").encode()
        row = got[str(i)]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "5") if i in (1, 2) else ("response", None))
        assert i in (1, 2) or bytes(row.payload) == data


def test_warc_packages_keep_every_version_of_a_page(spark, out_dir):
    first, second = "a" * 2000, "b" * 2000
    df = spark.createDataFrame([(1, "u", first), (1, "u", second), (5, "v", first)],
                               "page_id bigint, url string, html string")
    write_packages(df, f"{out_dir}/packages")
    got = [(r.page, r.record_type, r.refers_to, r.payload and bytes(r.payload).decode())
           for r in read_packages(spark, f"{out_dir}/packages").collect()]
    assert sorted(got, key=str) == [("1", "response", None, second), ("1", "revisit", "5", None),
                                    ("5", "response", None, first)]


def test_zip64_directory_is_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as file:
        for i in range(66_000):  # more members than the plain directory can count
            file.writestr(zipfile.ZipInfo(str(i)), str(i))
        file.writestr("packed", "p" * 100, zipfile.ZIP_DEFLATED)
    members = stored_members(out)
    assert len(members) == 66_000
    start, length = members["65999"]
    assert out.getvalue()[start:start + length] == b"65999"


@pytest.mark.parametrize("exact", [False, True])
def test_vector_groups_find_all_near_copies(spark, exact):
    rng = np.random.default_rng(3)
    rows, n = [], 0
    for size in [1] * 100 + [2] * 80 + [5] * 20 + [150]:
        base = rng.standard_normal(16)
        for _ in range(size):
            rows.append((n, (base + rng.standard_normal(16) * 0.1).tolist(), n % 2 if size == 5 else 1))
            n += 1
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(n + i, v, 1) for i, v in enumerate(odd)] + [(n + 50, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(df, exact=exact).collect()}
    x = np.array([v for _, v, _ in rows[:n]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([k for *_, k in rows[:n]])
    links = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(n)])
    assert (found <= links).all() and found.sum() >= (1 if exact else 0.98) * links.sum()
    if (found == links).all():
        smallest = np.arange(n)
        for _ in range(n):
            near = np.where((x @ x.T >= 0.93) & (label[:, None] == label), smallest, n).min(axis=1)
            if (near == smallest).all():
                break
            smallest = near
        assert [got[i].component_id for i in range(n)] == smallest.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(n, n + len(odd)))
    assert len(got) == len(rows)


@pytest.mark.parametrize("rows, common", [(9_000, 0.85), (30_000, 0.0)])  # close together, and far apart
def test_vector_pairs_are_found_among_many_of_one_label(spark, rows, common):
    rng = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    x = np.sqrt(common) * np.eye(64)[0] + np.sqrt(1 - common) * unit(rng.standard_normal((rows, 64)))
    x = unit(x)
    aside = rng.standard_normal((1000, 64))
    aside = unit(aside - (aside * x[:1000]).sum(axis=1, keepdims=True) * x[:1000])
    x[-1000:] = 0.935 * x[:1000] + np.sqrt(1 - 0.935 ** 2) * aside
    table = pa.table({"vec_id": np.arange(rows), "label": np.ones(rows, np.int32),
                      "embedding": pa.FixedSizeListArray.from_arrays(x.ravel(), 64).cast(pa.list_(pa.float64()))})
    got = near_duplicate_vectors(spark.createDataFrame(table)).toPandas().set_index("vec_id").component_id.sort_index()
    assert (got.loc[:999].to_numpy() == got.loc[rows - 1000:].to_numpy()).mean() >= 0.998


def test_no_vectors_at_all(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")
    assert near_duplicate_vectors(empty).collect() == near_duplicate_vectors(empty, exact=True).collect() == []
