import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import collect_by_id, generate_prose, read_sample_table
from tests.support import make_df, collect_sorted
from wattgale.llm import html_text, queries
from wattgale.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)

# All pages in these tests, including their notices and user comments, are synthetic.
BLOCKS = [
    "A title",
    generate_prose(1, 40),
    "Short.",
    "A subheading",
    generate_prose(2, 40),
    generate_prose(3, 30),
    "End.",
]
TAGS = ["h1", "p", "p", "h2", "p", "p", "p"]
PARTS = [f"<{tag}>{text}</{tag}>" for tag, text in zip(TAGS, BLOCKS)]
BODY = "".join(PARTS)
NAV_LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(6)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(f"<p>{generate_prose(seed, 40)}</p>" for seed in range(10, 16))


def build_sections(tag: str, *class_names: str) -> str:
    """Wrap each pair of blocks after the title in a `tag` element with the corresponding class name."""
    sections = zip(class_names, PARTS[1::2], PARTS[2::2], strict=True)
    return "".join(
        f"<{tag} class='{name}'>{first}{second}</{tag}>"
        for name, first, second in sections
    )


LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS}</nav><main><article>{BODY}</article>"
        f"<section id='comments'><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>"
        "<footer>Printed on recycled pixels.</footer>"
    ),
    "named divisions": (
        f"<div class='cookieBanner'>{generate_prose(7, 30)}</div><div id='menu'>{NAV_LINKS}</div><div class='page has-sidebar'>"
        f"<div class='post'>{BODY}</div><div class='side-bar sidebar'>{COMMENTS_HTML}</div></div>"
        f"<div class='user-comments'>{COMMENTS_HTML}</div>"
    ),
    "nameless divisions": (
        f"<div class='a'>{NAV_LINKS}</div><div class='b'>Buy our things today</div><div class='c'>{BODY}</div>"
        f"<div class='d'>{NAV_LINKS}</div><div class='e'><div><b>Kim</b><p>{generate_prose(8, 20)}</p></div></div><div>2031</div>"
    ),
    "table": f"<table><tr><td>{NAV_LINKS}<td>{BODY}<tr><td>{NAV_LINKS}</table>",
    "inside a form": f"<form>{NAV_LINKS}<article>{BODY}</article></form>",
    "interrupted": (
        f"<article><header>{PARTS[0]}<span class='share'>Share</span></header>{''.join(PARTS[1:3])}"
        f"<div class='ad-slot'>{generate_prose(9, 20)}</div><script>write('<p>no</p>')</script><p hidden>Unseen.</p>"
        f"<section>{''.join(PARTS[3:])}</section><form><label>Mail</label></form>{NAV_LINKS}<footer>Tags</footer></article>"
    ),
    "split in sections": (
        f"{NAV_LINKS}<div>{PARTS[0]}<div class='part'>{''.join(PARTS[1:3])}</div><div class='promo'>Offer</div>"
        f"<div class='part'>{''.join(PARTS[3:])}</div></div>{NAV_LINKS}"
    ),
    "outweighed by nameless comments": f"<div>{NAV_LINKS}</div><div>{BODY}</div><div>{COMMENTS_HTML}</div><div>{NAV_LINKS}</div>",
    "comments inside main": f"<main><div>{BODY}</div><div><h3>Replies</h3>{COMMENTS_HTML}</div></main>",
    "title and byline apart": f"{NAV_LINKS}{PARTS[0]}<div>By Kim, today</div><div>{''.join(PARTS[1:])}</div>{NAV_LINKS}",
    "own header": f"{NAV_LINKS}<div><div class='entry-header'>{PARTS[0]}<p>Today</p></div>{''.join(PARTS[1:])}</div>",
    "lead above a section": f"{NAV_LINKS}<div>{''.join(PARTS[:3])}<div>{''.join(PARTS[3:])}</div></div>{NAV_LINKS}",
    "misnamed wrapper": f"<div class='content-sidebar-wrap'><div>{BODY}</div><aside>{generate_prose(5, 30)}</aside></div>",
    "line breaks": f"<div><div>{generate_prose(6, 20)}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{NAV_LINKS}</div></div>",
    "unclosed": f"{NAV_LINKS}<div>" + "".join(f"<p><b>{text}<br>" for text in BLOCKS),
    "a division for each block": f"<main>{PARTS[0]}{''.join(f'<div>{part}</div>' for part in PARTS[1:])}</main>",
    "three unlike parts": f"<main>{PARTS[0]}{build_sections('div', 'intro', 'body', 'outro')}</main>",
    "topics named like furniture": (
        f"<article>{PARTS[0]}{build_sections('section', 'social-impact', 'related-work', 'market-share')}</article>"
    ),
    "open for comments": (
        f"<header><h1>Site</h1></header><article class='post comments-open'>{BODY.replace('h1', 'h2')}</article>"
    ),
    "page builder": f"{NAV_LINKS}{PARTS[0]}<div class='elementor-widget-container'>{''.join(PARTS[1:])}</div>{NAV_LINKS}",
    "text only in furniture's clothes": f"{NAV_LINKS}{PARTS[0]}<div class='widget'>{''.join(PARTS[1:])}</div>{NAV_LINKS}",
    "discussion inside the article": f"<article>{BODY}<div class='discussion'>{COMMENTS_HTML}</div></article>",
    "signed comments inside the article": (
        f"<article>{BODY}<div>"
        + f"<div><p>Kim says:</p><p>{generate_prose(20, 60)}</p></div>" * 3
        + "</div></article>"
    ),
    "counted comments in the same flow": f"{NAV_LINKS}<div>{BODY}<h2>6 responses</h2>{COMMENTS_HTML}</div>",
    "named commenters": f"<div class='x'>{BODY}</div><div>"
    + f"<div><b>Kim</b>{COMMENTS_HTML}</div>" * 2
    + "</div>",
    "teasers as articles": f"<div>{BODY}</div>{NAV_LINKS}"
    + f"<article>{NAV_LINKS}<p>{generate_prose(21, 15)}</p></article>" * 3,
    "flat": f"{NAV_LINKS}<div>Buy our things today</div>{BODY}<div>Visit us</div>{NAV_LINKS}<p>© 2031</p>",
    "title above the article": f"{NAV_LINKS}{PARTS[0]}<article>{''.join(PARTS[1:])}</article><div>{COMMENTS_HTML}</div>",
    "dated comments": (
        f"<article>{BODY}<section><h3>What readers say</h3>"
        + f"<div><b>Kim</b> on 3 May 2031<p>{generate_prose(22, 30)}</p></div>" * 2
    ),
    "comments as nested articles": f"<article>{BODY}"
    + f"<article><footer>Kim</footer>{COMMENTS_HTML}</article>" * 2,
    "a list of teasers": (
        f"<div>{BODY}</div><div><h2>More</h2>"
        + f"<div><h3><a href='/'>Story</a></h3><p>{generate_prose(23, 20)}</p></div>"
        * 5
    ),
    "nameless sidebar first": f"<div><h3>About</h3><p>{generate_prose(24, 30)}</p><p>{generate_prose(25, 30)}</p></div><div>{BODY}</div>",
    "nameless footer": f"{NAV_LINKS}<div class='x'>{BODY}</div><div><p>{generate_prose(26, 30)}</p>{NAV_LINKS}</div>",
    "site name as h1": f"<div id='header'><h1>Site</h1></div><div>{BODY.replace('h2', 'h3').replace('h1', 'h2')}</div>",
    "sections with headers": (
        f"<header>{PARTS[0]}</header><section>{''.join(PARTS[1:3])}</section>"
        f"<section><div class='section-header'>{PARTS[3]}</div>{''.join(PARTS[4:])}</section>"
    ),
    "a sidebar in a wrapper named after it": (
        f"{PARTS[0]}<div class='sidebar-right'><div>{''.join(PARTS[1:])}</div><div id='sidebar'>{COMMENTS_HTML}</div></div>"
    ),
    "a section about adverts": (
        f"<article>{''.join(PARTS[:3])}<section class='ad-spending'>{''.join(PARTS[3:])}</section>"
        f"<section class='wide related-posts'><h2>Read on</h2>{COMMENTS_HTML}</section></article>"
    ),
    "bare lead under the title": f"{NAV_LINKS}{PARTS[0]}<div><div>{BLOCKS[1]}</div><div>{''.join(PARTS[2:])}</div></div>",
    "footer in the next table row": f"<table><tr><td>{NAV_LINKS}<td><font>{'<br><br>'.join(BLOCKS)}<tr><td>Webmaster",
    "a last part beyond an inset": (
        f"{NAV_LINKS}<div>{PARTS[0]}<div>{''.join(PARTS[1:5])}</div><aside>{NAV_LINKS * 2}</aside>"
        f"<div>{''.join(PARTS[5:])}</div></div>{NAV_LINKS}"
    ),
    "a box of links in the article": (
        f"<article>{''.join(PARTS[:3])}<div><h3>Read more</h3>{NAV_LINKS}</div>{''.join(PARTS[3:])}</article>"
    ),
    "lead in the header": f"<article><header>{''.join(PARTS[:2])}<p>By Kim</p></header>{''.join(PARTS[2:])}</article>",
    "logo as h1": f"<h1><a href='/'>Site</a></h1>{NAV_LINKS}<article>{BODY.replace('h1', 'h2')}</article><div>{COMMENTS_HTML}",
    "an alert and an inline advert": (
        f"<article>{''.join(PARTS[:2])}<div role='alert'>{generate_prose(27, 20)}</div>{PARTS[2]}"
        f"<ins class='adsbygoogle'>Buy our things</ins>{''.join(PARTS[3:])}</article>"
    ),
    "nameless consent notice": (
        f"{NAV_LINKS}<div class='x'>{BODY}</div><div><p>By going on you agree to our use of cookies. {generate_prose(28, 15)}</div>"
    ),
    "a last part beyond related links": (
        f"{NAV_LINKS}<div>{PARTS[0]}<div>{''.join(PARTS[1:5])}</div><div class='related'>{NAV_LINKS * 2}</div>"
        f"<div>{''.join(PARTS[5:])}</div></div>{NAV_LINKS}"
    ),
    "title above a table of contents": f"{NAV_LINKS}<div>{PARTS[0]}</div><nav>{NAV_LINKS}</nav><div>{''.join(PARTS[1:])}</div>",
    "title above many details": f"{NAV_LINKS}<div>{PARTS[0]}{'<div>Today</div>' * 5}</div><div>{''.join(PARTS[1:])}</div>",
    "a body that is marked for adverts": (
        f"<article>{''.join(PARTS[:2])}<div class='article-body js-inline-ads'>{''.join(PARTS[2:])}</div></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert main_text(page) == "\n\n".join(BLOCKS)
    assert main_text(page.replace("><", ">\n  <")) == "\n\n".join(BLOCKS)


def nameless_page(seed: int) -> tuple[str, str]:
    """Return a page of unannotated divs and its expected text. Menus and teasers split and surround the article."""
    rng = random.Random(seed)
    blocks = []
    sections = []
    for level in "122"[: rng.randint(1, 3)]:
        texts = [
            generate_prose(rng.random(), rng.randint(25, 40))
            for _ in range(rng.randint(3, 6))
        ]
        texts.insert(rng.randrange(len(texts) + 1), "Just so.")
        wrap = rng.choice(
            ["<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>"]
        ).format
        blocks += ["A heading", *texts]
        sections.append(
            f"<div><h{level}>A heading</h{level}>{''.join(map(wrap, texts))}</div>"
        )
    teaser = f"<div>{NAV_LINKS}<div><p>{generate_prose(seed, rng.randint(15, 30))}</p></div>{NAV_LINKS}</div>"
    return teaser + rng.choice([NAV_LINKS, teaser]).join(
        sections
    ) + teaser, "\n\n".join(blocks)


def accuracy_on_unannotated_pages() -> float:
    return np.mean(
        [
            main_text(page) == expected
            for page, expected in map(nameless_page, range(200))
        ]
    )


def test_ratios_alone_extract_full_article_from_unannotated_pages():
    assert accuracy_on_unannotated_pages() == 1


@pytest.mark.parametrize(
    ("step", "off"),
    [("smooth", lambda values, _: values), ("two_means_threshold", lambda _: 0)],
)
def test_accuracy_on_unannotated_pages_drops_without_smoothing_or_clustering(
    monkeypatch, step, off
):
    monkeypatch.setattr(html_text, step, off)
    assert accuracy_on_unannotated_pages() < 0.1


def test_keeps_lists_tables_and_sections_whose_id_matches_heading():
    cells = [str(number) for number in range(40)]
    items = [f"{number} eggs" for number in range(20)]
    body = (
        f"{BODY}<table>{''.join(f'<tr><td>{cell}<td>{cell}' for cell in cells)}</table>"
        f"<section id='cookies'><h2>Cookies</h2><ul><li>{'<li>'.join(items)}</ul></section>"
        f"<section id='discussion'><h2>Discussion</h2>{PARTS[1]}"
        "<pre>x <span class='comment'># why</span></pre></section>"
    )
    expected_blocks = [
        *BLOCKS,
        *np.repeat(cells, 2),
        "Cookies",
        *items,
        "Discussion",
        BLOCKS[1],
        "x # why",
    ]
    for tag in ("article", "div"):
        assert main_text(f"{NAV_LINKS}<{tag}>{body}</{tag}>{NAV_LINKS}") == "\n\n".join(
            expected_blocks
        )


@pytest.mark.parametrize("mark", ["Monday 3 May 2031", "The minister replied:"])
def test_keeps_dated_or_quoted_blocks_followed_by_article_text(mark):
    entry = generate_prose(30, 30)
    closing_text = generate_prose(31, 30)
    entries = f"<div><p>{mark}</p><p>{entry}</p></div>" * 3
    page = f"{NAV_LINKS}<article>{BODY}{entries}<p>{closing_text}</p><div>{entries}</div></article>{NAV_LINKS}"
    assert main_text(page) == "\n\n".join([*BLOCKS, *[mark, entry] * 3, closing_text])


def test_keeps_section_titled_discussion_and_second_article():
    sections = "".join(
        f"<div id='{name}'><h2>{name}</h2>{PARTS[1]}</div>"
        for name in ("discussion", "outlook")
    )
    page = f"<main><article>{BODY}{sections}</article><article>{BODY.replace('h1', 'h2')}</article></main>"
    assert main_text(page) == "\n\n".join(
        [*BLOCKS, "discussion", BLOCKS[1], "outlook", BLOCKS[1], *BLOCKS]
    )


def test_keeps_article_paragraph_resembling_cookie_notice():
    recipe = f"We use cookies for the base. {generate_prose(32, 30)}"
    page = f"{NAV_LINKS}<div>{''.join(PARTS[:2])}<p>{recipe}</p>{''.join(PARTS[2:])}</div>{NAV_LINKS}"
    assert main_text(page) == "\n\n".join([*BLOCKS[:2], recipe, *BLOCKS[2:]])


def test_site_name_above_navigation_is_not_treated_as_title():
    assert main_text(
        f"<h1>Site</h1>{NAV_LINKS}<div>{''.join(PARTS[1:])}</div>"
    ) == "\n\n".join(BLOCKS[1:])


def test_keeps_heading_whose_id_matches_its_text():
    page = f"<article>{BODY}<h2 id='sidebar'>Sidebar</h2>{PARTS[1]}<h2 id='comments'>Comments</h2>{COMMENTS_HTML}</article>"
    assert main_text(page) == "\n\n".join([*BLOCKS, "Sidebar", BLOCKS[1]])


def test_prefers_short_article_to_long_boilerplate_and_ignores_ad_only_page():
    ad_html = f"<div class='ad'>{generate_prose(1, 40)}</div>"
    comments = f"<div id='comments'>{COMMENTS_HTML}</div>"
    assert (
        main_text(f"{ad_html}<article><h1>A</h1><p>b</article>{comments}") == "A\n\nb"
    )
    assert main_text(
        f"{NAV_LINKS}<div>{''.join(PARTS[:2])}</div>{comments}"
    ) == "\n\n".join(BLOCKS[:2])
    assert main_text(f"{NAV_LINKS}{ad_html}<article></article>") == ""


def test_normalises_html_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;\n chips&#33; &#x263A;<br>un<i>broken</i> <a href='/'>link</a><!-- no --></p>"
    page += "<ul><li>1<li>2"
    assert main_text(page) == "Fish & chips! ☺ unbroken link\n\n1\n\n2"


def test_smoothing_and_clustering():
    assert smooth(np.full(2, 5.0), 1.0) == pytest.approx([5, 5])
    assert smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([0.1, 5.0, 0.3, 4.0, 6.0])) == 4.0
    assert two_means_threshold(np.array([4.0, 4.2])) == 4.0


@given(
    st.lists(
        st.sampled_from(
            "< > </ <![ <!-- & &# ; x <p> </p> <a </a> <li> </ul> <tr> <td> <b> <svg>".split()
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = main_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages_duplicate_rows_column_collisions_and_empty_input(
    spark,
):
    paragraphs = [generate_prose(seed, 20) for seed in range(10_000)]
    pages = [
        (0, None),
        (1, ""),
        (2, f"<nav>{NAV_LINKS}</nav><footer>Only furniture.</footer>"),
        (3, "<div>" * 20_000 + "Deep &#" + "9" * 5000 + ";"),
        (4, "<article><p>" + "<p>".join(paragraphs)),
        (None, "No markup"),
        (None, "No markup"),
    ]
    pages_df = make_df(spark, "page_id BIGINT, html STRING", pages).withColumn(
        "text", lit(7)
    )
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == [
        *[(None, "No markup")] * 2,
        (0, ""),
        (1, ""),
        (2, ""),
        (3, "Deep \N{REPLACEMENT CHARACTER}"),
        (4, "\n\n".join(paragraphs)),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    actual = collect_by_id(queries.html_text(spark, data_dir), "page_id")
    for page in read_sample_table(data_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", page["html"] or "", re.DOTALL)
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert list(actual[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]
