"""Vector codes, whitening and page texts against plain versions of the same rules.

The pages, vectors and texts here are made up for the tests.
"""

import hashlib

import numpy as np
import pytest

from pricetide.llm import codebooks, pages, vectors, whitening

COLUMNS = "vec_id long, embedding array<float>, label int, code string, task int, vector string, n long"


def vector_rows(spark, vectors, labels=None):
    return spark.createDataFrame(
        [(i, vector, (labels or {}).get(i, i % 3), "c", 1, "v", 2) for i, vector in enumerate(vectors)], COLUMNS)


@pytest.fixture(scope="module")
def points():
    """Groups of near points, with repeated ones, in eight dimensions."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(40, 8))
    made = (centres[draw.integers(0, 40, 900)] + draw.normal(scale=0.1, size=(900, 8))).astype("f4")
    made[100:130] = made[7]
    return made


@pytest.fixture(scope="module")
def unusable():
    return [None, [], [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8]


def plain_codes(points):
    parts = np.split(np.floor(1024 * points.astype(float)).astype(int), 4, axis=1)
    books = [part[:256].copy() for part in parts]

    def nearest(part, book):
        apart = np.square(part[:, None] - book[None]).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(4):
        for part, book in zip(parts, books):
            entry = nearest(part, book)[0]
            for k in set(entry):
                book[k] = [int(total) // int((entry == k).sum()) for total in part[entry == k].sum(axis=0)]
    found = [nearest(part, book) for part, book in zip(parts, books)]
    codes = ["".join(f"{entry[i]:02x}" for entry, _ in found) for i in range(len(points))]
    values = ",".join(str(value) for book in books for value in book.ravel())
    return codes, sum(error for _, error in found), hashlib.sha256(values.encode()).hexdigest()


def test_vector_codes_equal_a_plain_search(spark, points, unusable):
    labels = {i: None for i in range(0, 900, 4)}
    rows = vector_rows(spark, points.tolist() + unusable, labels).repartition(5)
    got = codebooks.compress_vectors(rows).orderBy("vec_id").collect()
    codes, errors, digest = plain_codes(points)
    assert [(row["code"], row["error"]) for row in got] == list(zip(codes, errors))
    assert {row["codebooks_sha256"] for row in got} == {digest}
    of = lambda i: labels.get(i, i % 3)
    assert [row["label_error"] for row in got] == [
        sum(error for j, error in enumerate(errors) if of(j) == of(i)) for i in range(900)]


def test_slices_find_the_first_of_equally_near_entries():
    entries = np.array([[5, 5], [0, 0], [0, 4], [4, 0], [0, 0]])
    entry, error = codebooks.Codebook(entries).nearest(np.array([[0, 0], [2, 2], [0, 2], [10 ** 6, 0]]))
    assert entry.tolist() == [1, 1, 1, 0] and error.tolist() == [0, 8, 4, (10 ** 6 - 5) ** 2 + 25]


def test_vector_codes_of_few_and_odd_rows(spark, unusable):
    assert codebooks.compress_vectors(vector_rows(spark, unusable)).collect() == []
    assert codebooks.compress_vectors(vector_rows(spark, [])).collect() == []
    got = codebooks.compress_vectors(vector_rows(spark, [[1.0] * 8, [1.0] * 8, [3e38] * 8, [1.0, 2.0, 3.0]])).collect()
    assert {row["vec_id"]: (row["code"], row["error"]) for row in got} == {
        0: ("00000000", 0), 1: ("00000000", 0), 2: ("02020202", 0), 3: ("00000000", 0)}


def test_rank_one_updates_keep_the_decomposition():
    draw = np.random.default_rng(1)
    for kind in range(5):
        found, scatter = whitening.Spectrum.empty(6), np.zeros((6, 6))
        for i in range(60):
            vector = [draw.normal(size=6), np.eye(6)[i % 6], np.full(6, 2.0), np.zeros(6),
                      draw.integers(-2, 3, 6) * 1e3 ** (i % 2)][kind].astype(float)
            found.add_direction(vector)
            scatter += np.outer(vector, vector)
        assert np.allclose(found.axes.T @ found.axes, np.eye(6), atol=1e-12)
        assert np.allclose(found.axes * found.values @ found.axes.T, scatter, atol=1e-10 * max(1, scatter.max()))


def test_whitening_equals_a_direct_solution(spark, points, unusable):
    # Forty tasks, so that their spectra are merged in two steps.
    rows = vector_rows(spark, points.tolist() + unusable).repartition(40)
    got = whitening.whiten_vectors(rows).orderBy("vec_id", "component").toPandas()
    steps = np.floor(64 * points.astype(float)).astype(int) + 1_000_000
    apart = steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(apart.T @ apart / 900)
    values, axes = values[::-1], axes[:, ::-1]
    want, found = apart @ axes / np.sqrt(values), got["whitened"].to_numpy().reshape(900, 8)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got["explained"].to_numpy().reshape(900, 8), values / values.sum())
    assert got["deviation"].tolist() == np.repeat(np.square(900 * steps - steps.sum(axis=0)).sum(axis=1), 8).tolist()
    assert set(got["n"]) == {900} and got["identity_error"].max() < 1e-9


def test_whitening_of_few_and_odd_rows(spark, unusable):
    assert whitening.whiten_vectors(vector_rows(spark, unusable)).collect() == []
    assert whitening.whiten_vectors(vector_rows(spark, [])).collect() == []
    alone = whitening.whiten_vectors(vector_rows(spark, [[1.0, 2.0]] * 2 + [[3e38, 1.0, 0.0]])).collect()
    assert len(alone) == 7 and {(row["whitened"], row["explained"], row["deviation"]) for row in alone} == {(0, 0, 0)}
    line = whitening.whiten_vectors(vector_rows(spark, [[1.0, 1.0], [-1.0, -1.0]])).collect()
    assert sorted((row["component"], round(abs(row["whitened"]), 9)) for row in line) == [(1, 1), (1, 1), (2, 0), (2, 0)]


PROSE = "It was the end of the day and all of the boats were in the harbour."


@pytest.mark.parametrize("page, text", [
    # What the elements say.
    (f"<nav>Home</nav><article><h1>Boats</h1><p>{PROSE}</p><footer>by me</footer></article><footer>{PROSE}</footer>",
     f"Boats {PROSE}"),
    (f"<form><main><p>In</p><aside>{PROSE}</aside></main></form>", "In"),
    (f"<article><p>One</p><article><p>{PROSE}</p></article></article>", "One"),
    (f"<article class=no-comments><p>One</p><section id='comment-list'>{PROSE}</section></article>", "One"),
    # Blocks of a page without an article element.
    (f"<div><span>Shop</span></div><div><a href=/>Start</a></div><h2>Boats</h2><div>{PROSE}</div><div>They sank.</div>"
     "<div><a>More</a></div><div>Terms</div><div>2024</div>", f"Boats {PROSE} They sank."),
    (f"<div>{PROSE}</div><div class='top-ad'>{PROSE}</div><div class='cookie-notice'>{PROSE}</div>", PROSE),
    (f"<div>{PROSE}</div><ul><li><a>{PROSE}</a></ul>", PROSE),
    # Link lists in an article go, linked words in its text stay.
    (f"<article><p>{PROSE}</p><p><a>Read on</a></p><ul><li><a>One</a><li><a>Two</a></ul></article>", f"{PROSE} Read on"),
    # Text that no word list knows stays where the page says that it is the article.
    ("<article><p>## %% 12 " + "zzz " * 40 + "</p></article>", "## %% 12 " + "zzz " * 39 + "zzz"),
    # Markup.
    ("<article>a<b>b</b>c<br>d\n\t e&nbsp;&amp;lt; &#233;&eacute; 3 < 4 &unknown;<!-- <p>x</p> -->f</article>",
     "abc d e &lt; éé 3 < 4 &unknown;f"),
    ("<article>a<script>if (a<b) '</p>'</script><style>p{}</style><img alt='>'>b<p title=\"</article>\">c</article>d",
     "ab c"),
    ("<article><p><b>One<br><p>Two</article><p>Three", "One Two"),
    ("<article><p>cut off <a hre", "cut off"),
    ("", ""), ("<", ""), ("<article></article>", ""), ("<script>x", ""),
])
def test_main_text(page, text):
    assert pages.main_text(page) == text


def test_page_tables(spark):
    rows = [(1, "u", None, "t", 5), (1, "u", "", "t", 5), (None, None, "<article>\U0001f600 é</article>", "t", 5),
            (2, "v", "<article>" + "<p>word</p>" * 100_000 + "</article>", "t", 5)]
    schema = "page_id long, url string, html string, text string, n_chars int"
    got = pages.extract_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((row["page_id"] or 0, row["n_chars"]) for row in got) == [(0, 3), (1, 0), (1, 0), (2, 499_999)]
    assert pages.extract_texts(spark.createDataFrame([], schema)).count() == 0


def test_codes_stay_even_where_vectors_share_a_direction():
    """At a mean cosine of a half between all vectors no bucket is crowded, and near
    vectors still meet in a table."""
    draw = np.random.default_rng(2)
    sample = vectors.unit(draw.normal(size=(4000, 64)) + np.r_[8.0, np.zeros(63)])
    assert 0.45 < (sample[:500] @ sample[500:1000].T).mean() < 0.55
    axes, middle, width, tables = vectors.learn(sample, 256_000)
    found, near = (vectors.keys(values, axes, middle, width)[:, :tables]
                   for values in (sample, vectors.neighbours(sample, vectors.COSINE)))
    assert width == 8 and max(np.bincount(found[:, table]).max() for table in range(tables)) < 4000 * 0.03
    assert (found == near).any(axis=1).mean() >= vectors.RECALL
