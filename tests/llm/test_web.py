"""Web archive round trip, and URL rules with trust over links."""

import base64
import hashlib

import numpy as np

from dimforge.llm import link_trust, warc_archive


def test_archive_gives_every_record_back(spark, tmp_path):
    rows = [(3, "http://a/", "same é"), (1, "http://b/\r\nX: y", "same é"), (2, None, None), (4, "http://c/", ""), (5, "u", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc_archive.write_archive(pages, str(tmp_path / "a"))
    listed = {r.page_id: tuple(r)[1:] for r in warc_archive.list_records(spark, str(tmp_path / "a")).collect()}
    sha = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert listed == {
        1: (7, sha("same é"), "response", None),
        3: (7, sha("same é"), "revisit", 1),
        2: (0, sha(""), "response", None),
        4: (0, sha(""), "revisit", 2),
        5: (5, sha("other"), "response", None),
    }
    records = {r.page_id: r for r in warc_archive.read_records(spark, str(tmp_path / "a")).collect()}
    for page_id, _, html in rows:
        record, payload = bytes(records[page_id].record), bytes(records[page_id].payload)
        assert payload == (html or "").encode()
        head, block = record.split(b"\r\n\r\n", 1)
        length = int(head.rsplit(b"Content-Length: ", 1)[1])
        assert len(block) == length + 4 and b"\r\nX: y" not in head
        assert b"\r\nWARC-Date: 20" in head and (b"\r\nWARC-Profile: http" in head) == (listed[page_id][2] == "revisit")
        stored = payload if listed[page_id][2] == "response" else b""
        assert block.split(b"\r\n\r\n", 1)[1] == stored + b"\r\n\r\n"
    warc_archive.write_archive(pages.limit(0), str(tmp_path / "b"))
    assert warc_archive.list_records(spark, str(tmp_path / "b")).count() == 0


def test_rules_and_trust(spark):
    link = '<a href="http://{}/x">'.format
    rows = [
        (1, "http://Example.ORG/es/1", None),
        (2, "http://www.example.org/en/1?x", ""),
        (3, "http://example.org/en/2", link("friend.net")),
        (4, "http://notexample.org", None),
        (5, "http://x.com/de/", None),
        (6, "http://friend.net/", None),
        (7, "http://fan.info/a", link("x.com") + link("x.com")),
        (8, None, None),
        (9, "no scheme", link("x.com")),
        (10, "http://alone.info/", None),
        (10, "http://alone.info/", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:5] for r in link_trust.judge_urls(pages).collect()}
    assert found == {
        1: ("example.org", "/es/1", "example.org/es/", "block"),
        2: ("www.example.org", "/en/1", "example.org/en/1", "block"),
        3: ("example.org", "/en/2", "org/", "allow"),
        4: ("notexample.org", "", None, "allow"),
        5: ("x.com", "/de/", "com/de/", "block"),
        6: ("friend.net", "/", None, "allow"),
        7: ("fan.info", "/a", None, "block"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("alone.info", "/", None, "allow"),
    }
    assert link_trust.judge_urls(pages).count() == len(rows)
    assert link_trust.judge_urls(pages.limit(0)).count() == 0


def test_names_below_a_public_suffix_do_not_answer_for_each_other(spark):
    hosts = ["bad.co.uk", "good.co.uk", "www.bad.co.uk", "a.b.c.net", "c.net"]
    pages = spark.createDataFrame([(i, f"http://{host}/", None) for i, host in enumerate(hosts)], "page_id long, url string, html string")
    rules = [("block", "bad.co.uk", "/x"), ("allow", "good.co.uk", "/")]
    blocked = spark.createDataFrame([(9, "http://bad.co.uk/x", None)], pages.schema)
    found = {r.page_id: r.verdict for r in link_trust.judge_urls(pages.unionByName(blocked), rules).collect()}
    assert found == {0: "block", 1: "allow", 2: "block", 3: "allow", 4: "allow", 9: "block"}
    other = [("block", "bad.co.uk", "/")]
    assert {r.host: r.verdict for r in link_trust.judge_urls(pages, other).collect()}["good.co.uk"] == "allow"


def test_links_without_a_scheme_count(spark):
    pages = spark.createDataFrame([(1, "http://fan.info/", '<a href="//x.com/a">'), (2, "http://x.com/de/", None)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in link_trust.judge_urls(pages).collect()} == {1: "block", 2: "block"}


def test_scores_equal_a_dense_calculation(spark):
    # A chain that is longer than one round of steps, with a loop and a host that links on to nobody.
    edges = [(i, i + 1, 1 + i % 3) for i in range(20)] + [(5, 2, 2), (7, 30, 1), (20, 0, 1)]
    names = [f"h{i}" for i in range(31)]
    links = spark.createDataFrame([(names[a], names[b], n) for a, b, n in edges], "source string, target string, n_links long")
    seeds = spark.createDataFrame([("h0", 1.0, 0.0), ("h19", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in link_trust.spread(links, seeds, tolerance=1e-6).collect()}
    weights = np.zeros((31, 31))
    for a, b, n in edges:
        weights[a, b] = n
    for kind, (matrix, seed) in enumerate([(weights, 0), (weights.T, 19)]):
        share = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        exact = np.linalg.solve(np.eye(31) - link_trust.DAMPING * share.T, (1 - link_trust.DAMPING) * np.eye(31)[seed])
        assert np.allclose([found.get(name, (0, 0))[kind] for name in names], exact, atol=1e-6)
