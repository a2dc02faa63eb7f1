"""Trust and distrust over links against a dense calculation. Hosts and links are made up."""

from __future__ import annotations

import numpy as np

from dirloom.llm import url_filter


def test_scores_equal_a_dense_calculation(spark):
    draw = np.random.default_rng(8)
    count = np.triu(draw.integers(0, 4, (12, 12)) * (draw.random((12, 12)) < 0.3), 1)
    count += np.diag(np.ones(11, int), 1)  # a path of eleven links
    count[11, 0] = 2
    seeds = {"allowed": [0, 3], "blocked": [11]}
    hosts = spark.createDataFrame([(f"h{n}", float(n in seeds["allowed"]), float(n in seeds["blocked"])) for n in range(12)], "host string, allowed double, blocked double")
    links = spark.createDataFrame([(f"h{a}", f"h{b}", int(count[a, b])) for a, b in np.argwhere(count)], "source string, target string, links int")
    got = {r.host: (r.trust, r.distrust) for r in url_filter.host_scores(hosts, links).collect()}
    share = count / count.sum(1, keepdims=True)
    start = lambda kind: np.isin(np.arange(12), seeds[kind]).astype(float)
    trust = np.linalg.solve(np.eye(12) - url_filter.FOLLOWED * share.T, start("allowed"))
    distrust = np.linalg.solve(np.eye(12) - url_filter.FOLLOWED * share, start("blocked"))
    np.testing.assert_allclose([got[f"h{n}"] for n in range(12)], np.stack([trust, distrust], 1), atol=0.01)


def test_one_bad_link_among_many_does_not_block(spark):
    page = lambda *hosts: "".join(f'<a href="https://{host}/">x</a>' for host in hosts)
    rows = [
        (1, "https://bad.net/es/1", ""),
        (2, "https://clean.org/a", page("bad.net", *(f"good{n}.org" for n in range(49)))),
        (3, "https://ring.org/a", page("bad.net", "bad.net", "good1.org")),
        (4, "https://far.org/", page("ring.org")),
        (5, None, None),
    ]
    got = {r.page_id: r.verdict for r in url_filter.with_verdict(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block", 5: "allow"}
