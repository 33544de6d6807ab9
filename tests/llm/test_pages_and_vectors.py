"""Page texts, the style tree, vector links and components on made-up input."""

import numpy as np
from pyspark.sql import functions as F

from revlens.llm import near_vectors, page_text
from revlens.llm.components import connected_components
from revlens.llm.small_world import SmallWorld


def test_furniture_goes_and_blocks_stay_in_order():
    page = """<html><head><title>no</title></head><body><header>no</header><nav><a>no</a></nav>
    <article><header><h1>Title</h1></header><p>One <b>bold</b>&nbsp;&amp; two<br>three<p>Four
    <ul><li>five<li>six</ul><aside>no</aside><form>no</form><script>if (a < b) "</p>"</script>
    <!-- no --><div class="reader comments"><p>no</div></article><div id="cookie-notice">no</div><footer>no"""
    assert page_text.main_text(page).split("\n\n") == ["Title", "One bold & two three", "Four", "five", "six"]
    assert page_text.main_text("") == "" and page_text.main_text("plain < text") == "plain < text"
    assert page_text.main_text("<p 'unclosed <b>text</b>" * 2_000) is not None


def test_names_alone_do_not_hide_the_article():
    pages = {
        '<div class="content has-sidebar"><article><p>Story</p></article></div>': "Story",
        '<article class="post no-sidebar"><p>Story</p></article>': "Story",
        '<div class="widget"><article><p>Long story</p></article><div class="related"><article>Teaser</article></div></div>': "Long story",
        '<article><header class="entry-header"><h1>Title</h1></header><p>Story</p><div class="share">no</div></article>': "Title\n\nStory",
        '<main><article><p>Story</p></article></main><article class="teaser"><p>Other</p></article>': "Story",
        '<article><p>Story</p></article><div class="comments"><article><p>A much longer comment</p></article></div>': "Story",
        '<div class="sidebar"><p>no</p></div><p>Story</p>': "Story",
    }
    assert {page: page_text.main_text(page) for page in pages} == pages


def test_the_style_tree_judges_articles_too(spark):
    page = "<article><p>Story {0} of the day is told here</p><p>Share this story</p></article>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    # A site that gives one article under many addresses keeps it.
    rows += [(100 + i, f"https://b.example/{i}", f"<article><p>One story told again and again</p><p>{i}</p></article>") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert texts == {i: f"Story {i} of the day is told here" for i in range(12)} | {100 + i: f"One story told again and again\n\n{i}" for i in range(12)}


def test_the_style_tree_finds_what_a_site_repeats(spark):
    page = "<body><div class='top'><p>Same on all pages</p></div><div class='text'><p>Story {0}</p><p>End {0}</p></div></body>"
    rows = [(i, f"https://Site.example/{i}", page.format(i)) for i in range(12)]
    rows += [(90, "https://small.example/", page.format("x")), (91, None, None), (92, "no host", "<p>a</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert texts[3] == "Story 3\n\nEnd 3"
    assert texts[90] == "Same on all pages\n\nStory x\n\nEnd x"
    assert texts[91] == "" and texts[92] == "a"
    assert page_text.extract_text(pages.limit(0)).isEmpty()


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(1)
    centres = random.standard_normal((40, 16))
    vectors = np.concatenate([c + 0.12 * random.standard_normal((n, 16)) for c, n in zip(centres, [150, *[5] * 20, *[1] * 19])])
    vectors = np.concatenate([vectors, vectors[:3], 7 * vectors[:2]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(10_000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, links int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    assert len(found) == len(rows)
    exact = near.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= exact).all() and got.sum() >= 0.99 * exact.sum()
    assert all(found[i].component_id == 0 for i in np.flatnonzero(near[0]))
    assert all(found[10_000 + i].n_links == 0 for i in range(len(odd)))


def test_every_vector_of_a_large_group_is_found():
    random = np.random.default_rng(6)
    vectors = random.standard_normal(64) + 0.1 * random.standard_normal((600, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(unit.astype(np.float32))
    assert graph.audit(0.9, 600) == 1
    # With no link left to a tenth of the group, full beams must not pass for found nodes.
    graph.layers[0][graph.layers[0] % 10 == 7] = -1
    assert graph.audit(0.9, 16) < 0.95
    graph._reach_all()
    assert graph.audit(0.9, 600) == 1
    query, _ = near_vectors.links_in_shard(graph, unit, unit[:40], 0.9, 16)
    assert len(query) == 40 * 600


def test_components_of_chains_stars_and_nothing(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    star = spark.range(1, 500).select((F.col("id") + 1_000).alias("a"), F.lit(1_000).alias("b"))
    found = connected_components(chain.unionAll(star)).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(301)} | {i: 1_000 for i in range(1_000, 1_500)}
    assert len(found) == 801 and connected_components(chain.limit(0)).isEmpty()
