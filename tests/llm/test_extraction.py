import random
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from flowguard.llm.extraction import extract_main_text, main_text
from flowguard.llm.markup import tokens
from flowguard.llm.wrappers import MAX_TERMS, from_json, generalise, parse_page, to_json
from tests.llm.support import generate_text
from tests.support import make_df, sort_rows, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
# Maps each layout to its (page, paragraph, reader comment) HTML templates.
LAYOUTS = {
    "semantic": (
        "<!DOCTYPE html><head><title>{title}</title><script>a='</p>'</script></head>"
        "<body class=has-sidebar><header><h1>Site</h1></header><nav>{links}</nav><main><article>"
        "<header><h1>{title}</h1></header>{body}<div class='x ad-slot'>{advert}</div>"
        "<form><p>Sign up</p></form><section id=comments>{comments}</section></article></main>"
        "<aside>{advert}</aside><footer>&copy; {advert}</footer>",
        "<p>{}",
        "<article><p>{1}</p><footer>{0}</footer></article>",
    ),
    "unnamed": (
        "<div class=a>{notice}</div><div class=b>{links}</div><div class=c><div class=d>"
        "<h1>{title}</h1>{body}<div class=e>Tell your friends</div><div class=f>{links}</div>"
        "</div><div class=g>{advert}</div></div><div class=h>{comments}</div><div>{notice}</div>",
        "<p>{}</p>",
        "<div class=i><div class=j>{0}</div><p>{1}</p></div>",
    ),
    "nested": (
        "<div><h1>Site</h1>{links}</div><div id=w><div class=t><h1>{title}</h1></div>"
        "<div class=u>{body}<div class=k>{comments}</div></div></div><p>{notice}</p>",
        "<div class=v>{}</div>",
        "<div><b>{0}</b><p>{1}</p></div>",
    ),
    "blog": (
        "<div class='page has-sidebar'><header><h1>Site</h1></header><div class='post tag-social'>"
        "<div class=entry-header><h1>{title}</h1></div><div class=entry>{body}</div>"
        "<div class=x>{advert}</div></div><ol class=commentList>{comments}</ol></div>",
        "<p><span>{}</span></p>",
        "<li><cite>{0}</cite><p>{1}",
    ),
    "table": (
        "<form><table><tr><td class=l>{links}<td class=m><h1>{title}</h1>{body}"
        "<td class=r>{advert}</table></form><center>{notice}</center>",
        "{}<br><br>",
        "",
    ),
}


def make_page(layout, seed):
    """Return a page's HTML and its expected article text."""
    page_template, paragraph_template, comment_template = LAYOUTS[layout]
    rng = random.Random(seed)

    def generate_texts(min_count, max_count, n_words):
        return [
            generate_text(rng.getrandbits(30), n_words)
            for _ in range(rng.randint(min_count, max_count))
        ]

    (title,), (advert,), paragraphs = (
        generate_texts(1, 1, 5),
        generate_texts(1, 1, 12),
        generate_texts(1, 8, 30),
    )
    html = page_template.format(
        title=title,
        advert=advert,
        notice=generate_text(0, 150),
        links="<ul>"
        + "".join(f"<li><a href=/>{text}</a>" for text in generate_texts(2, 30, 6))
        + "</ul>",
        body="".join(map(paragraph_template.format, paragraphs)),
        comments="".join(
            comment_template.format(text[:6], text) for text in generate_texts(0, 9, 40)
        ),
    )
    return html, "\n".join([title, *paragraphs])


def induce_wrapper(pages):
    return reduce(generalise, (parse_page(tokens(html))[0] for html in pages), None)


def test_mismatches_generalise_to_slots_and_repeated_or_optional_groups():
    wrapper = induce_wrapper(
        [
            "<h1>Books</h1><dl><dt>A<dd>1</dl><p>x",
            "<h1>Books</h1><div class=new>New!</div><dl><dt>B<dd>2<dt>C<dd>3</dl><p>y<p>z",
            "<h1>Books</h1><dl><dt>D<dd>4</dl>",
        ]
    )
    assert str(from_json(to_json(wrapper))) == (
        "<h1>#FIXED</h1>(<div.new>#FIXED</div>)?"
        "<dl>(<dt>#SLOT</dt><dd>#SLOT</dd>)+</dl>(<p>#SLOT</p>)*"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_text_from_unseen_pages(layout):
    wrapper = to_json(induce_wrapper(make_page(layout, seed)[0] for seed in range(10)))
    for html, article in (make_page(layout, seed) for seed in range(60)):
        assert main_text(html, wrapper) == article


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t c&nbsp;d <p> <P>e<b>f</b>g",
            "a &lt; b! é c d\nefg",
        ),
        (
            "1 < 2 <!-- <p>no --> <p title='a>b'>yes<style>p{}</style><script>never",
            "1 < 2\nyes",
        ),
        ("</div></p>a<br>b<span hidden>c</span><img hidden>d<svg/>e<iframe>", "a\nbde"),
        (
            "<article><h2>a</h2><ul><li>b<li>c</ul><table><td>d<td>e</table>f",
            "a\nb\nc\nd\ne\nf",
        ),
        (
            "<article><p>See <a href=x>this long link</a>.<p>a<p>a",
            "See this long link.\na\na",
        ),
        ("<div class=ad>A far longer advert</div><article><h1>Hi</h1></article>", "Hi"),
        (
            "<article><p>long" + "<section><p>b<ul><li>c</section>" * 2,
            "long\nb\nc\nb\nc",
        ),
        (
            "<main><h1>a</h1><div><p>long</div><pre>c</pre><div><p>d</div>",
            "a\nlong\nc\nd",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(10),
)
def test_converts_html_to_text_blocks(html, text):
    assert main_text(html, None) == text


@pytest.mark.parametrize("depth", [63, 64, 5000])
def test_element_roles_apply_at_any_nesting_depth(depth):
    html = (
        "<nav>Menu</nav><p>A long text beside the article</p><article><h1>Title</h1><p>One</p>"
        "<div class=ad><div>Buy</div>now</div><div hidden><p>Unseen</div><p>Two</p>"
        "<section id=comments><article><p>Nice</article></section></article><footer>End</footer>"
    )
    assert main_text("<div>" * depth + html, None) == "Title\nOne\nTwo"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_detects_layout_inside_many_unclosed_containers(layout):
    cases = [
        ("<div>" * 100 + html, text)
        for html, text in (make_page(layout, n) for n in range(10))
    ]
    wrapper = to_json(induce_wrapper(html for html, _ in cases))
    assert [(html, main_text(html, wrapper)) for html, _ in cases] == cases


def test_deeply_nested_end_tags_close_only_matching_elements():
    advert = (
        "<div class=ad>" + "<div>" * 100 + "Buy" + "</div>" * 100 + "<p>Buy now</div>"
    )
    assert main_text(advert + "<p>Text", None) == "Text"


def test_deeply_nested_roles_can_be_aligned():
    html = "<article><p>Text</p>" + "<aside><article><blockquote>Remark" * 2000
    assert main_text(html, to_json(induce_wrapper([html] * 2))) == "Text"


def test_duplicate_pages_are_not_treated_as_boilerplate():
    html = "<div class=c><h1>Title</h1><p class=lead>Lead</p><p>One</p><p>Two</p></div>"
    assert (
        main_text(html, to_json(induce_wrapper([html] * 9))) == "Title\nLead\nOne\nTwo"
    )


def test_wrapper_is_bounded_and_preserves_text_without_common_layout():
    css_classes = [generate_text(n, 4).replace(" ", "") for n in range(800)]
    pages = [
        f"<article><p class={css_class}>{css_class}</p></article>"
        for css_class in css_classes
    ]
    wrapper = induce_wrapper(pages)
    assert len(list(wrapper.walk())) <= MAX_TERMS
    assert [main_text(html, to_json(wrapper)) for html in pages[::20]] == css_classes[
        ::20
    ]


FRAGMENTS = "<p> </p> <div> </div> <h1> <li> <td> <article> <header> <a href> <!-- <x ' \" > & a b"


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS.split()), max_size=60).map("".join),
        min_size=1,
    )
)
@settings(max_examples=200, deadline=None, database=None)
def test_malformed_html_yields_subsequence_of_text_blocks(pages):
    wrapper = to_json(induce_wrapper(pages))
    for html in pages:
        blocks = iter(parse_page(tokens(html))[1])
        assert all(line in blocks for line in main_text(html, wrapper).splitlines())


def test_induces_separate_wrapper_per_host(spark, either_join):
    cases = [
        (seed, f"https://{layout}.example/{seed}", *make_page(layout, seed))
        for seed in range(12)
        for layout in LAYOUTS
    ]
    paragraphs = [generate_text(n, 9) for n in range(5000)]
    cases += [cases[0], (None, None, "<p>No host", "No host")]
    cases += [(20, "::", None, ""), (21, "a", "", "")]
    cases += [
        (22, "long.example", "<p>".join(["", *paragraphs]), "\n".join(paragraphs))
    ]
    pages_df = make_df(spark, [case[:3] for case in cases], PAGE_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("text", "host", "wrapper", "n_chars")}
    )
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert rows(extract_main_text(pages_df)) == expected


def make_unmarked_page(layout_id, seed):
    """Return HTML with layout-specific CSS classes and notice, and its expected article text."""
    html, article = make_page("unnamed", 10 * layout_id + seed)
    class_suffix = "".join(chr(ord("q") + int(digit)) for digit in str(layout_id))
    html = re.sub(r"class=(\w)", rf"class=\1{class_suffix}", html)
    banner = "<div class=z>Sale</div>" * (seed == 0)
    return (
        banner + html.replace(generate_text(0, 150), generate_text(layout_id, 150)),
        article,
    )


def test_extracts_same_text_whether_or_not_layouts_share_a_host(spark, either_join):
    cases = [
        (layout_id, *make_unmarked_page(layout_id, seed))
        for seed in range(5)
        for layout_id in range(80)
    ]
    shared_host_rows = [
        (n, "https://all.example/", html) for n, (_, html, _) in enumerate(cases)
    ]
    separate_host_rows = [
        (n, f"https://{layout_id}.example/", html)
        for n, (layout_id, html, _) in enumerate(cases)
    ]
    expected = sort_rows(
        (n, url, cases[n][2]) for n, url, _ in shared_host_rows + separate_host_rows
    )
    pages_df = make_df(
        spark, shared_host_rows + separate_host_rows, PAGE_SCHEMA
    ).repartition(3)
    assert rows(extract_main_text(pages_df), "page_id", "url", "text") == expected


def test_detects_template_despite_per_page_css_classes(spark):
    cases = [make_page("unnamed", seed) for seed in range(600)]
    css_classes = [generate_text(n, 4).replace(" ", "") for n in range(600)]
    input_rows = [
        (n, "a.example", f"{cases[n][0]}<div class={css_class}>x</div>")
        for n, css_class in enumerate(css_classes)
    ]
    result_df = extract_main_text(make_df(spark, input_rows, PAGE_SCHEMA))
    assert rows(result_df, "page_id", "text") == [
        (n, text) for n, (_, text) in enumerate(cases)
    ]


def test_handles_empty_input(spark):
    assert extract_main_text(make_df(spark, [], PAGE_SCHEMA)).count() == 0
