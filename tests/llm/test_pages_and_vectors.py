"""Operators on web pages and embeddings. All pages and vectors are made up for the tests."""

import gzip
import hashlib
import time

import numpy as np

from dinerlake.llm import main_text, vector_duplicates, vector_search, web_archive
from dinerlake.llm.labelled_pages import LABELLED_PAGES

PAGES = "page_id long, url string, html string, digest string"


def test_main_text_of_an_unseen_page(spark):
    page = (
        "<html><head><title>No</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie-banner'>We like cookies</div><article><h1>Soup &amp; bread</h1><p>Boil\n  the <b>water</b>,"
        "<br>then wait.<p>Serve it &#233;arly.</article><div id='comments'><p>Nice soup, thank you all</p></div>"
        "<footer>All rights reserved</footer></body></html>"
    )
    rows = [(1, "u", page, None), (2, None, None, None), (3, "u", "", None), (4, "u", "<nav>x</nav>", None)]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1].text == "Soup & bread\n\nBoil the water, then wait.\n\nServe it éarly."
    assert got[1].n_chars == len(got[1].text)
    assert [got[i].text for i in (2, 3, 4)] == ["", "", ""]


def test_marginals_equal_enumeration():
    model = main_text.train(LABELLED_PAGES)
    nodes = main_text.parse("<div class=ad><p>one two</p></div><p>three</p>")
    got = model.marginals(nodes)
    weight = np.zeros((3,) * len(nodes))
    for states in np.ndindex(*weight.shape):
        value = (1.0, 1e-3, 1e-3)[states[0]]
        for i, node in enumerate(nodes[1:], 1):
            value *= model.child[states[node.parent]][states[i]]
            value *= np.prod([model.likelihood[f][states[i]] for f in node.features if f in model.likelihood])
        weight[states] = value
    for i in range(1, len(nodes)):
        one = weight.sum(axis=tuple(k for k in range(len(nodes)) if k != i))
        assert abs(got[i] - one[main_text.MAIN] / one.sum()) < 1e-9


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 600 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://a/1", long), (9, "http://a/9", long), (5, "http://a/5", long), (2, "b\r\nX: y", "short"), (3, None, "short")]
    rows += [(4, "http://a/4", None), (6, "http://a/6", "")]
    repeated = [(7, "http://a/7", "twice"), (8, "http://a/8", "x" * 1000)] * 2
    df = spark.createDataFrame([(*r, "extra") for r in rows + repeated], PAGES)
    web_archive.write_archives(df, str(tmp_path / "archives"), str(tmp_path))
    records = web_archive.read_archives(spark, str(tmp_path / "archives"), with_payload=True)
    found = [(int(r.metadata.fields["page-id"]), r) for r in web_archive.assemble(records).collect()]
    assert len(found) == len(rows) + len(repeated)
    assert sorted((page, r.response.type) for page, r in found if page in (7, 8)) == [
        (7, "response"), (7, "response"), (8, "response"), (8, "revisit")
    ]
    got = dict(found)
    for page, url, html in rows:
        payload = (html or "").encode()
        response = got[page].response
        assert (response.payload_bytes, response.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert response.type == ("revisit" if page in (1, 5) else "response")
        assert bytes(response.payload) == (b"" if page in (1, 5) else payload)
        assert got[page].request.type == "request"
    assert got[1].response.refers_to == got[5].response.refers_to == got[9].capture_id


def test_archives_are_read_from_their_content(tmp_path):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    (tmp_path / "a b").write_bytes(gzip.compress(record))
    for content in (None, record, gzip.compress(record)):
        with web_archive._open(f"file:{tmp_path}/a b", content) as stream:
            assert [block for _, block in web_archive.records_of(stream)] == [b"ab"]


def test_a_response_may_name_its_request(spark):
    schema = "record_id string, type string, concurrent_to array<string>"
    rows = [("r", "response", ["q"]), ("q", "request", []), ("m", "metadata", ["r"]), ("x", "metadata", [])]
    got = web_archive.assemble(spark.createDataFrame(rows, schema)).collect()
    assert [(r.capture_id, r.request.record_id, r.metadata.record_id) for r in got] == [("r", "q", "m")]


def vectors(n, seed=1):
    x = np.random.default_rng(seed).normal(size=(n, 16))
    x[n // 2 : n // 2 + 40] = x[0] + 0.05 * x[n // 2 : n // 2 + 40]
    x[5] = x[6] = x[7]
    return x


ODD_VECTORS = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (9005, [], 1), (None, [1.0] * 16, 1)]
EMBEDDINGS = "vec_id long, embedding array<double>, label int"


def test_vector_groups_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 100)
    x = vectors(400)
    labels = [None if i % 50 == 49 else i % 2 for i in range(400)]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(x)]
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows + ODD_VECTORS, EMBEDDINGS), str(tmp_path))
    got = {r.vec_id: r for r in got.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    link = unit @ unit.T >= 0.93
    link &= np.array([[a is not None and a == b for b in labels] for a in labels])
    np.fill_diagonal(link, False)
    root = np.arange(400)
    for _ in range(50):
        root = np.array([min([root[i], *root[link[i]]]) for i in range(400)])
    assert [got[i].n_links for i in range(400)] == link.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(400)] == root.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (9001, 9002, 9003, 9004, 9005, None))


def test_rows_that_repeat_a_vec_id_stay_single(spark, tmp_path):
    df = spark.createDataFrame([(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 0.0], 0)], EMBEDDINGS)
    got = vector_duplicates.near_duplicate_vectors(df, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component_id) for r in got) == [(1, 1)] * 3 + [(2, 2)]


def test_vector_search_fills_every_rank_with_the_least_budget(spark, tmp_path):
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors(1500))], EMBEDDINGS)
    got = vector_search.nearest_by_product(df, "vec_id % 20 = 0", str(tmp_path), recall=0.0)
    assert got.count() == 75 * 20


def test_vector_search_recall(spark, tmp_path):
    from pyspark.sql import functions as F

    # The last vector is delivered without its trailing zeros.
    x = np.vstack([vectors(1500), np.eye(16)[0] * 3])
    rows = [(i, v.tolist()[: 1 if i == 1500 else None], 0) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows + ODD_VECTORS, EMBEDDINGS)
    got = vector_search.nearest_by_product(df, F.col("vec_id") % 20 == 0, str(tmp_path / "a")).toPandas()
    assert len(got) == 76 * 20
    hits = 0
    for query, found in got.groupby("query_id"):
        score = x @ x[query]
        found = found.sort_values("rank")
        assert found["score"].is_monotonic_decreasing and np.allclose(found["score"], score[found["vec_id"]])
        score[query] = -np.inf
        hits += len(set(np.argsort(-score)[:20]) & set(found["vec_id"]))
    assert hits >= 0.9 * len(got)
    few = vector_search.nearest_by_product(df.where("vec_id < 3"), F.col("vec_id") == 0, str(tmp_path / "b")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert vector_search.nearest_by_product(df.limit(0), F.col("vec_id") == 0, str(tmp_path / "c")).count() == 0


def test_main_text_of_plain_elements_and_of_unclosed_tags():
    # Made-up pages whose elements have no telling names, and pages that never close a tag.
    first = "The old mill on the river was sold last week to local bakers, who plan to grind their own flour there again."
    second = "Nobody had used the wheel since the flood, and its beams will need months of careful repair before it turns."
    model = main_text.train(main_text.LABELLED_PAGES)
    menu = "<div><a href='/'>Home</a> <a href='/b'>Shop</a></div>"
    for body in (f"<div>{first}</div><div>{second}</div>", f"<div><div>{first}</div><div>{second}</div></div>"):
        assert main_text.main_text(f"<html><body>{menu}{body}</body></html>", model) == f"{first}\n\n{second}"
    start = time.monotonic()
    for page in ("<a" * 100_000, "<div " * 100_000, "<p>x</p><!-- " + "<b" * 100_000):
        main_text.main_text(page, model)
    assert time.monotonic() - start < 3
    assert main_text.parse("<p>a</p><script>b")[-1].text == main_text.parse("<p>a</p><!-- b")[-1].text == "a"
    assert main_text.parse("<p>a</p><script>b</script> c")[-1].text == "c"
