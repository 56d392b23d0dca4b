"""Page extraction and the embedding join. All rows are made up for the tests."""

import time

import numpy as np

from starloom.llm import embeddings, pages

PAGE = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>'</script></head><body><nav><ul><li>menu</li></ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><div class='post-%d'><h1>Head &amp; more</h1><p>First   <b>bold</b>\n text"
        "<p>Second&nbsp;one with quite some words<br>and a break</p><form>Sign up</form></div><div id='comments'><p>me too me too "
        "me too me too me too me too me too me too me too me too me too</p></div><footer>(c)</footer></body></html>")


def test_main_text(spark):
    rows = [(i, f"http://h.example/{i}", PAGE % i, "clash") for i in range(5)]
    rows += [(10, None, None, ""), (11, "http://h.example/x", "", ""), (12, "x", "just text < 3", ""), (13, "http://o.example", "<p>a<p>b", "")]
    found = {r.page_id: r for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    want = "Head & more\nFirst bold text\nSecond one with quite some words and a break"
    assert all(found[i].text == want and found[i].n_chars == len(want) for i in range(5))
    assert [found[i].text for i in (10, 11, 12, 13)] == ["", "", "just text < 3", "a\nb"]
    assert pages.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_articles_in_sections_and_marked_containers(spark):
    one, two = "First section with its own words. " * 9, "Second section, a little shorter. " * 4
    menu = "<div class='top'><a href='/'>Home</a> <a href='/a'>About us</a></div>"
    sections = f"{menu}<div class='story'><h1>Headline</h1><section class='lead'><p>{one}</section><section class='more'><p>{two}</section></div>"
    marked = "<div class='content has-sidebar'><article class='post comments-open'><p>{}</article><div class='side-menu'>Menu</div></div>"
    rows = [(i, f"http://a.example/{i}", sections) for i in range(3)] + [(9, "http://b.example/", marked.format(one))]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Headline\n{one.strip()}\n{two.strip()}" for i in range(3))
    assert found[9] == one.strip()


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 6))
    vectors = np.concatenate([base, base[:12] + rng.standard_normal((12, 6)) * 0.2, base[:3], base[3:5] * 7]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2, 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [None] * 6, [1.0, 2.0], [float("inf")] * 6]
    rows += [(100 + i, v, 0, 0) for i, v in enumerate(odd)] + [(200, vectors[0].tolist(), None, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, n int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(unit)) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    component = np.arange(len(unit))
    for _ in component:
        component = np.array([min([component[i], *component[linked[i]]]) for i in range(len(unit))])
    for cell_rows in (4, 8192):
        found = {r.vec_id: r for r in embeddings.near_duplicates(table, cell_rows=cell_rows).collect()}
        assert [found[i].n_links for i in range(len(unit))] == linked.sum(axis=1).tolist()
        assert [found[i].component_id for i in range(len(unit))] == component.tolist()
        assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 100)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_no_task_holds_a_whole_cell(spark):
    rng = np.random.default_rng(8)
    rows = [("g", v.tolist(), i, 1) for i, v in enumerate(rng.standard_normal((1500, 16)))]
    points = spark.createDataFrame(rows, "grp string, vector array<double>, id long, n long")
    sizes, met = {}, set()
    for r in embeddings.deal(points, 0.93, cell_rows=100, max_pivots=4096).collect():
        ids = np.frombuffer(r.ids, np.int64)
        sizes[r.cell, r.one, r.two] = sizes.get((r.cell, r.one, r.two), 0) + len(ids)
        met.update(ids.tolist())
    assert max(sizes.values()) < 300 and met == set(range(1500))


def test_forms_and_unlinked_boilerplate():
    story = "<h1>Headline</h1><p>" + "A story with enough words to be one. " * 5 + "<p>" + "It goes on for a second paragraph as well. " * 4
    want = ["Headline", ("A story with enough words to be one. " * 5).strip(), ("It goes on for a second paragraph as well. " * 4).strip()]
    around = ("<body><div class='header'>The best site for stories since 1999, read by many people every day</div>{}<div class='legal'><p>"
              "All texts belong to their owners and may not be copied without their consent.</div><div id='right-column'>Today is a fine day"
              "</div></body>").format
    for html in (f"<body><form action='/'><div class='story'>{story}</div><input type=hidden></form></body>", around(f"<div class='story'>{story}</div>"),
                 around(f"<form><div class='story'>{story}</div></form>"), f"<div class='story'>{story}</div><form><p>Your e-mail address, please</form>"):
        assert pages.Page(html).extract([]).split("\n") == want


def test_broken_markup_takes_linear_time():
    for html in ("<a " * 300_000, "<a " * 300_000 + ">", "<a x='\"" * 140_000 + ">", "<a href=\"x " * 90_000 + "<b>", "<p>x</q>" * 100_000,
                 "<div>" * 50_000 + "x" + "</div>" * 50_000, "<!-- " * 200_000):
        start = time.process_time()
        pages.Page(html).extract([])
        assert time.process_time() - start < 15  # seconds where it took minutes
    assert pages.Page("<p>one</p><a title='never ends>two</a><p>three</p>").extract([]).split("\n") == ["one", "two", "three"]
