"""Vector and address operators against brute force over small made-up rows."""

import numpy as np
import pytest

from retention.llm import topk_search
from retention.llm.embedding_dedup import embedding_groups
from retention.llm.topk_search import integer_weights, top_k
from retention.llm.url_filter import judge_urls


def vectors(spark):
    """Sixty random directions, near copies of the first ones, exact copies, and vectors without a direction."""
    rng = np.random.default_rng(3)
    base = rng.standard_normal((60, 16))
    near = base[np.repeat(np.arange(6), 12)] + 0.12 * rng.standard_normal((72, 16))
    rows = [x.astype(np.float32).tolist() for x in (*base, *near, *base[:5], *base[:5])]
    rows += [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").repartition(3), rows


def usable(row):
    return bool(row) and None not in row and bool(np.isfinite(row).all())


@pytest.mark.parametrize("part_rows", [8192, 7])
def test_groups_equal_brute_force(spark, part_rows):
    table, rows = vectors(spark)
    ids = [i for i, r in enumerate(rows) if usable(r) and any(r) and len(r) == 16]
    x = np.array([rows[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    group = np.array(ids)
    for _ in ids:
        group = np.where(near, group[None], len(rows)).min(axis=1)
    links = dict(zip(ids, near.sum(axis=1) - 1, strict=True))
    component = dict(zip(ids, group, strict=True))
    got = embedding_groups(table, part_rows=part_rows).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["vec_id"]
        assert (r["n_links"], r["component_id"]) == (links.get(i, 0), component.get(i, i)), i
        assert r["kept"] == (r["component_id"] == i)


@pytest.mark.parametrize("dimension", [8, 64])
def test_isolated_pairs_are_linked(spark, dimension):
    """Pairs without other neighbours, also where a half of the components holds nine tenths of the squared length."""
    rng = np.random.default_rng(5)
    pairs = []
    for cosine in (0.901, 0.95, 0.98, 0.99):
        for rest in (1, 1 / 3):
            one, other = rng.standard_normal((2, 400 if dimension == 64 else 2, dimension))
            one[:, dimension // 2:] *= rest
            one /= np.linalg.norm(one, axis=1, keepdims=True)
            other -= (one * other).sum(axis=1, keepdims=True) * one
            other /= np.linalg.norm(other, axis=1, keepdims=True)
            pairs += [*zip(one, cosine * one + np.sqrt(1 - cosine**2) * other, strict=True)]
    rows = [(2 * i + k, v.tolist()) for i, pair in enumerate(pairs) for k, v in enumerate(pair)]
    got = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert [r["vec_id"] for r in got if not r["n_links"]] == []
    assert sum(r["kept"] for r in got) <= len(pairs)


def test_top_k_equals_brute_force(spark):
    table, rows = vectors(spark)
    weights = integer_weights(table, "vec_id", "embedding", 256)
    whole = {i: np.floor(256 * np.array(r, float)).astype(int) for i, r in enumerate(rows)
             if usable(r) or r == []}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q][:len(v)] @ v[:len(whole[q])]), i) for i, v in whole.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, top_k(weights.where("id % 10 = 0"), weights).collect())) == sorted(want)
    assert top_k(weights.where("id < 0"), weights).count() == 0
    assert top_k(weights.where("id = 1"), weights.where("id < 3")).count() == 2


def test_repeated_rows_take_one_place(spark, monkeypatch):
    table, rows = vectors(spark)
    once = integer_weights(table, "vec_id", "embedding", 256)
    want = sorted(map(tuple, top_k(once.where("id % 10 = 0"), once).collect()))
    # Small blocks also split the table into many pairs of blocks.
    monkeypatch.setattr(topk_search, "CANDIDATE_BLOCK", (20_000, 500))
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", (2_000, 100))
    twice = integer_weights(table.unionByName(table), "vec_id", "embedding", 256)
    assert sorted(map(tuple, top_k(twice.where("id % 10 = 0"), twice).collect())) == want
    clash = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 3.0]), (1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in integer_weights(clash, "vec_id", "embedding", 1).collect()] == [(1, [1, 3])]


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("Example.org", "/es/", "block"), ("com", "/de", "allow"),
                                   ("a.com", "/de", "block"), (None, "/", "block")], "host string, path string, verdict string")
    cases = {"http://x.org/es/": ("org/", "allow"), "https://www.EXAMPLE.org/es/1?a#b": ("example.org/es/", "block"),
             "http://org/q": ("org/", "allow"), "http://notexample.org/es/": ("org/", "allow"), "http://x.org": (None, "allow"),
             "http://b.a.com/der": ("a.com/de", "block"), "http://ba.com/de": ("com/de", "allow"), "x.org/": (None, "allow"),
             "": (None, "allow"), None: (None, "allow"), "http://y.net/http://x.org/": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, *cases])], "page_id int, url string, host string")
    got = {(r["page_id"]): (r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(2 * len(cases))] == [*cases.values()] * 2
    assert judge_urls(pages, rules.where("host = 'none'")).where("verdict = 'allow'").count() == 2 * len(cases)
