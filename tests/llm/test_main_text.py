import itertools
import random

from fleetwire.llm import main_text
from tests.llm import corpus

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{}</style><script>var t="</p><p>no";</script></head>
<body class="page-with-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies, and this made-up sentence is long enough to look like prose to anyone.</div>
<!-- <p>hidden</p> --><div class="ad">Buy   now</div>
<article><h1>T &amp; x</h1><p><b>First &lt;one&gt;
 line<br>goes&nbsp;on.<p>Ti.</p><ul><li>item</li></ul><aside>See also</aside><p>Last &#233;&copy</p></article>
<section id="comments"><p>I disagree with every single word of this article, says a made-up reader.</p></section>
<form><label>Mail</label></form><footer>&copy; someone &middot; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE) == "T & x\nFirst <one> line goes on.\nTi.\nitem\nLast é©"


def test_page_without_article_element():
    prose = [corpus.words(random.Random(i), 40) for i in range(4)]
    links = "".join(f'<div><a href="/{i}">link {i}</a></div>' for i in range(6))
    page = f"<body>{links}<div><p>{prose[0]}<p>{prose[1]}<p>Short one.<p>{prose[2]}</div><div>{prose[3]}</div>{links}</body>"
    assert main_text.main_text(page).split("\n") == [*prose[:2], "Short one.", *prose[2:]]


def test_wrappers_of_whole_pages():
    prose = [corpus.words(random.Random(i), 30) for i in range(4)]
    text = "".join(f"<p>{p}</p>" for p in prose)
    menu = '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'
    for start, end in [('<div class="content-sidebar-wrap">', "</div>"), ("<form>", "</form>"), ('<div id="no-comments">', "</div>")]:
        for inner in ("main", "article", "div"):
            page = f"<body>{start}{menu}<{inner}>{text}</{inner}><footer>{prose[0]}</footer>{end}</body>"
            assert main_text.main_text(page).split("\n") == prose
    for area in ("nav", "footer", "aside", 'div class="comments-area"'):
        assert main_text.main_text(f"<{area}><article>{text}</article></{area.split()[0]}>") == ""


def test_doubtful_blocks_inside_an_article():
    prose = [corpus.words(random.Random(i), 30) for i in range(4)]
    share = '<p><a href="/a">Tweet</a> <a href="/b">Send by mail</a></p>'
    page = (
        f'<article><h1>Title</h1><p>{prose[0]}</p><p class="advert">{prose[3]}</p><p>{prose[1]}</p>'
        f'<ul><li>One<li class="promo"><p>Buy now</p><li>Two</ul><div class="notice">{prose[3]}</div><p>{prose[2]}</p>{share}</article>'
    )
    assert main_text.main_text(page).split("\n") == ["Title", prose[0], prose[1], "One", "Two", prose[2]]


def test_linked_sources_of_an_article():
    prose = [corpus.words(random.Random(i), 30) for i in range(2)]
    links = "".join(f'<li><a href="/{i}">Source number {i}</a></li>' for i in range(12))
    page = f'<article><p>{prose[0]}</p><h2>Sources</h2><ol>{links}</ol><ul class="share">{links}</ul></article><div><ul>{links}</ul></div>'
    assert main_text.main_text(page).split("\n") == [prose[0], "Sources", *(f"Source number {i}" for i in range(12))]


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(60):
        n = rng.randint(1, 8)
        gains = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]
        one_way = [(a, b, rng.uniform(0, 2)) for a, b in itertools.permutations(range(n), 2) if rng.random() < 0.2]
        cost = lambda keep: sum(max(g, 0) if not k else max(-g, 0) for g, k in zip(gains, keep)) + sum(
            w for a, b, w in edges if keep[a] != keep[b]
        ) + sum(w for a, b, w in one_way if keep[a] and not keep[b])
        best = min(cost(keep) for keep in itertools.product([True, False], repeat=n))
        assert abs(cost(main_text.minimum_cut(gains, edges, one_way)) - best) < 1e-9


def test_odd_pages(spark, tmp_path):
    long = "<article>" + "<p>word &amp; word</p>" * 5000 + "</article>"
    rows = [(1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<article><p>cut <b cla"), (5, "u", "<nav>only</nav>"), (6, "u", long), (6, "u", long), (None, None, "</p></div>")]
    folder = corpus.write_tables(tmp_path, pages=spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    found = main_text.main_text_report(spark, folder).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == texts[2] == texts[5] == texts[None] == "" and texts[4] == "cut"
    assert texts[6] == "\n".join(["word & word"] * 5000)
