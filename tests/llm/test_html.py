"""Tests for HTML wrapper induction and article extraction. All pages and hosts are synthetic."""

import random
from functools import partial

import pyarrow as pa
import pytest

from fillhouse.llm import html_extraction, wrappers
from fillhouse.llm.html_extraction import extract_main_text, infer_wrappers
from fillhouse.llm.main_text import extract_article_text
from fillhouse.llm.wrappers import dump, generalise, load, page_expression
from tests.compare import values
from tests.llm.corpus import sorted_rows, generate_text, make_df

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><div class=ad>{advert}</div><main><article>{title}"
    "{body}<aside>{advert}</aside></article><section id=comments>{comments}</section></main><footer>{advert}</footer>",
    "classes": "<body class='has-sidebar'><div id=topMenu>{menu}</div><div class='post post-{n}'>{title}"
    "<div class=text>{body}<div class=share-bar>{advert}</div></div><div class=comments>{comments}</div></div>",
    "meaningless classes": "<div class=q>{menu}</div><div class=r>{notice}</div><div class=s><div class=t>{title}"
    "{body}<div class=u>{notice}</div></div><div class=v>{comments}</div></div><div class=w>{advert}</div>",
    "table": "<form><table><tr><td>{menu}<td>{title}{body}<td>{advert}<tr><td>{notice}</table></form>",
    "flat": "{menu}{title}{body}<div>{notice}</div>",
}


def make_article(page_id: int) -> list[str]:
    return [
        generate_text(page_id, 5),
        *(generate_text(100 * page_id + n, 80) for n in range(2 + page_id % 4)),
    ]


def page(layout: str, number: int) -> str:
    title, *paragraphs = make_article(number)
    comment = "<div class=c><div class=d>{}</div><p>{}</p></div>"
    return LAYOUTS[layout].format(
        n=number,
        title=f"<h1>{title}</h1>",
        body="".join(f"<p>{paragraph}" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{n}>{generate_text(number + n, 2)}</a>"
            for n in range(2 + number % 3)
        )
        + "</ul>",
        advert=generate_text(5000 + number, 12),
        notice=generate_text(6000, 40),
        comments="".join(
            comment.format(
                generate_text(number, 1), generate_text(7000 + number + n, 60)
            )
            for n in range(number % 6)
        ),
    )


def learn_wrapper(pages) -> wrappers.Term:
    wrapper, *expressions = map(page_expression, pages)
    for expression in expressions:
        generalise(wrapper, expression)
    return load(dump(wrapper))


def test_mismatches_generalise_to_slots_optionals_and_repetitions():
    wrapper = learn_wrapper(
        [
            "<h1>Shop</h1><h2>first name</h2><dl><dt>a<dd>b</dl>",
            "<h1>Shop</h1><h2>second name</h2><p>sale<dl><dt>c<dd>d<dt>e<dd>f</dl><ul><li>x<li>y</ul>",
            "<h1>Shop</h1><h2>third name</h2><dl><dt>g<dd>h</dl>",
        ]
    )
    assert str(wrapper) == (
        "<page><h1>#fixed</h1><h2>#text</h2>(<p>#text</p>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl>"
        "(<ul>(<li>#text</li>)+</ul>)?</page>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_from_unseen_pages(layout):
    wrapper = learn_wrapper(map(partial(page, layout), range(12)))
    for page_id in range(12, 30):
        assert extract_article_text(page(layout, page_id), wrapper) == "\n\n".join(
            make_article(page_id)
        )


def test_unmarked_boilerplate_is_not_removed_without_wrapper():
    assert generate_text(6000, 40) in extract_article_text(
        page("meaningless classes", 1), None
    )


def test_fixed_heading_is_kept_only_before_article_content():
    layout = "<h1>{}</h1><h2 id=search>Search</h2><p>{}<h3>See also</h3><ul><li><a href=/x>x</a></ul>"
    pages = [layout.format(*make_article(page_id)) for page_id in range(9)]
    assert extract_article_text(
        pages[0], learn_wrapper(pages)
    ) == "{}\n\nSearch\n\n{}".format(*make_article(0))


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a&amp;amp;b &#233;&#xE9;&eacute; &lt;p&gt;\n\t c</p>",
            "a&amp;b ééé <p> c",
        ),
        (
            "<P>in<B>li</b>ne<br>break<p title='a>b'>1 < 2<!-- <p>no --></P>",
            "inline break\n\n1 < 2",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><p>x<script>y',
            "x",
        ),
        (
            "<p>a<button>no</button> <svg/><span hidden>no<span>no</span>no</span>b<p hidden>no",
            "a b",
        ),
        (
            "<article><header><h1>T</h1></header><h2>a</h2><p>b<h2>c</h2><p>d<ul><li>e</article>",
            "\n\n".join("Tabcde"),
        ),
        (
            "<article><p>same<p>same<p><a href=x>a link</a></article>",
            "same\n\nsame\n\na link",
        ),
        ("<nav>menu</nav><footer>end</footer>", ""),
        (
            "<div>" * 5000 + "deep" + "</span></section>" * 5000 + "<nav>no</nav>",
            "deep",
        ),
        ("<p>x" + "<a " * 50_000, "x"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_malformed_and_edge_case_markup(html, expected):
    assert (
        extract_article_text(html, None)
        == extract_article_text(html, learn_wrapper([html] * 4))
        == expected
    )


def test_fuzzed_markup_preserves_all_article_text():
    rng = random.Random(1)
    tags = "<p> </p> <div> <h2> <ul> <li> </ul> <b> <td> <tr> <dt> <dd> <section> </section> <br>".split()
    pages = [
        "<article>" + "".join(f"{rng.choice(tags)} w{n}x{k} " for k in range(40))
        for n in range(200)
    ]
    wrapper = learn_wrapper(pages)

    assert len(wrapper.terms()) <= wrappers.MAX_TERMS
    for page_id, html in enumerate(pages):
        assert extract_article_text(html, wrapper).split() == [
            f"w{page_id}x{k}" for k in range(40)
        ]


def make_pages_df(spark, rows):
    return make_df(
        spark, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}, rows
    )


@pytest.mark.parametrize("broadcast_bytes", [0, html_extraction.MAX_BROADCAST_BYTES])
def test_multiple_hosts_and_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_article = [generate_text(n, 10) for n in range(5000)]
    cases = [
        (
            n,
            f"https://User@Host{n % 5}.example:80/{n}",
            page(list(LAYOUTS)[n % 5], n),
            make_article(n),
        )
        for n in range(60)
    ] + [
        *[(100, "http://copies.example/", page("semantic", 1), make_article(1))] * 9,
        (101, "http://host0.example/null", None, []),
        (102, "http://host0.example/empty", "", []),
        (
            103,
            "http://host0.example/long",
            "<main><article><p>" + "<p>".join(long_article),
            long_article,
        ),
        (None, None, "<p>no host", ["no host"]),
        (105, "not a url", "plain", ["plain"]),
    ]
    pages_df = make_pages_df(spark, cases)
    wrappers_df = infer_wrappers(pages_df)

    assert values(wrappers_df, "host", "n_pages")[:3] == [
        ("copies.example", 9),
        ("host0.example", 15),
        ("host1.example", 12),
    ]
    assert values(extract_main_text(pages_df, wrappers_df)) == sorted_rows(
        (n, url, "\n\n".join(t)) for n, url, _, t in cases
    )


def test_join_key_is_salted_for_skewed_and_null_hosts(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(html_extraction, "_PAGES_PER_SALT", 10)
    original_with_wrappers = html_extraction._with_wrappers
    rows_per_key = []

    def with_wrappers_spy(*args):
        rows_per_key.extend(
            values(
                original_with_wrappers(*args).groupBy("host", "salt").count(), "count"
            )
        )
        return original_with_wrappers(*args)

    monkeypatch.setattr(html_extraction, "_with_wrappers", with_wrappers_spy)
    large_host_rows = [
        (n, f"http://large.example/{n}", page("meaningless classes", n))
        for n in range(200)
    ]
    null_host_rows = [(n, None, page("semantic", n)) for n in range(200, 300)]
    extracted_df = extract_main_text(
        make_pages_df(spark, large_host_rows + null_host_rows)
    )

    assert values(extracted_df, "page_id", "text") == [
        (n, "\n\n".join(make_article(n))) for n in range(300)
    ]
    assert max(rows_per_key) < 30


def test_removes_rotating_and_near_constant_boilerplate_on_large_hosts(spark):
    hosts = {
        "five": ("meaningless classes", lambda n: n % 5),
        "forty": ("flat", lambda n: n % 40),
        "four-odd": ("flat", lambda n: min(n, 4)),
    }
    rows = [
        (
            n,
            f"//{host}.example/",
            page(layout, n).replace(
                generate_text(6000, 40) + "<", generate_text(variant(n), 40, "de") + "<"
            ),
        )
        for host, (layout, variant) in hosts.items()
        for n in range(150)
    ]
    extracted_df = extract_main_text(make_pages_df(spark, rows))
    assert values(extracted_df) == sorted_rows(
        (n, url, "\n\n".join(make_article(n))) for n, url, _ in rows
    )


def test_keeps_article_or_unseen_text_in_fixed_slot(spark):
    notice = generate_text(6000, 40)
    story = generate_text(1, 300, "de")
    url = "http://host.example/"
    train_rows = [
        (n, url, page("flat", n).replace(notice, notice if n else story))
        for n in range(30)
    ]
    eval_rows = [
        train_rows[0],
        (30, url, page("flat", 30)),
        (31, url, page("flat", 31).replace(notice, "new")),
    ]
    wrappers_df = infer_wrappers(make_pages_df(spark, train_rows))
    text_by_id = dict(
        values(
            extract_main_text(make_pages_df(spark, eval_rows), wrappers_df),
            "page_id",
            "text",
        )
    )

    assert story in text_by_id[0]
    assert [text_by_id[30], text_by_id[31]] == [
        "\n\n".join(make_article(30)),
        "\n\n".join([*make_article(31), "new"]),
    ]


def page_of_many_layouts(number: int) -> str:
    """Build a page in one of 300 layouts. The first page of each layout has a comment longer than the article."""
    title, *paragraphs = make_article(number)
    class_suffix = str(number % 300).translate(
        str.maketrans("0123456789", "bcfghjklmn")
    )
    return (
        f"<div class=x{class_suffix}><div class=t><h2>{title}</h2><p>{'<p>'.join(paragraphs)}<div class=u>{generate_text(6000, 40)}"
        f"</div></div><div class=v><p>{generate_text(number, 500 if number < 300 else 5, 'de')}</div></div>"
    )


@pytest.mark.parametrize(
    "partitions, broadcast_bytes", [(1, html_extraction.MAX_BROADCAST_BYTES), (12, 0)]
)
def test_extracts_all_layouts_when_host_exceeds_max_terms(
    spark, monkeypatch, partitions, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [(n, "http://many.example/", page_of_many_layouts(n)) for n in range(1800)]
    assert (
        sum(len(page_expression(html).terms()) - 1 for *_, html in rows[:300])
        > wrappers.MAX_TERMS
    )
    pages_df = make_pages_df(spark, rows).repartition(partitions)
    wrappers_df = infer_wrappers(pages_df)

    [serialized_wrapper] = values(wrappers_df.filter("host is not null"), "wrapper")
    assert len(load(serialized_wrapper).terms()) <= wrappers.MAX_TERMS
    for extracted_df in (
        extract_main_text(pages_df),
        extract_main_text(pages_df, wrappers_df),
    ):
        assert values(extracted_df, "page_id", "text") == [
            (n, "\n\n".join(make_article(n))) for n in range(1800)
        ]


def test_wrapper_preserves_counts_for_overflow_slots():
    wrapper = learn_wrapper(map(page_of_many_layouts, range(1800)))
    for page_id in range(300):
        assert extract_article_text(
            page_of_many_layouts(page_id), wrapper
        ) == "\n\n".join(make_article(page_id))


def test_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


STORY = "<h2>Title</h2><p>A story that is longer than all else.</p>"
PAGE_TEMPLATES = {
    "a class that tells of a state": "<article class='post comments-open'>{}</article>",
    "a class for the layout": "<div class=sidebar-right><div>{}</div><div class=sidebar><p>Us</p></div></div>",
    "a form around the page": "<form><nav><a href=/>Home</a></nav><article>{}</article></form>",
    "advert slots": "<article>{}<ins class=adsbygoogle>Buy</ins><div aria-label=Advertisement>Buy</div></article>",
    "embedded comments": "<article>{}<div id=disqus_thread><p>First!</p></div></article>",
    "a dialogue box": "<article>{}<div aria-modal=true>Sign in</div></article>",
}


@pytest.mark.parametrize("case", PAGE_TEMPLATES)
def test_separates_article_without_h1_from_boilerplate(case):
    assert (
        extract_article_text(PAGE_TEMPLATES[case].format(STORY), None)
        == "Title\n\nA story that is longer than all else."
    )


@pytest.mark.parametrize("name", ["comments", "comment-list", "comment"])
def test_comments_only_page_yields_empty_text(name):
    assert (
        extract_article_text(
            f"<div class={name}><h2>Readers</h2><article class=comment>{STORY}</article></div>",
            None,
        )
        == ""
    )


def test_keeps_comment_inside_inline_code():
    html = "<p><code>x = 1 <span class=comment># one</span></code> <span class=comment>First!</span></p>"
    assert extract_article_text(html, None) == "x = 1 # one"
