"""Merkle manifests against a plain recursion over lists."""

from hashlib import sha256

import numpy as np
import pytest

from retention.llm import merkle


def h(text):
    return sha256(text.encode()).hexdigest()


def plain_proof(level, at):
    """Root of ``level`` and the siblings of entry ``at`` as (before, after) pairs from below."""
    path = []
    while len(level) > 1:
        run = at - at % 16
        path.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level, at = [h("".join(level[i:i + 16])) for i in range(0, len(level), 16)], at // 16
    return level[0], path


@pytest.mark.parametrize("height", range(5))
def test_every_node_has_its_own_place(height):
    places = np.concatenate([merkle.addresses(height, d, np.arange(16 ** d)) for d in range(height + 1)])
    assert sorted(places) == list(range(merkle.size(height)))
    if height == 3:  # halves of two levels each: the root's part first, then one part for each of its grandchildren
        assert set(places[:17]) == set(range(17)) and places[17] == 17 and places[18] == 34


@pytest.mark.parametrize("span", [16, 256, 4096])
def test_rows_prove_like_a_plain_tree(spark, scratch, span):
    sizes = {None: 1, "": 16, "a": 17, "ä": 300, "b": 600, "c": 2} | {f"s{i:02d}": 1 for i in range(14)}
    rows = [(tree, i if tree != "c" else None, h(f"{tree}{i}"), h(f"{tree}{i}" + "!" * (i % 5 == 1)))
            for tree, n in sizes.items() for i in range(n)]
    got = merkle.prove_rows(spark.createDataFrame(rows, "tree string, id long, digest string, presented string").repartition(5),
                            f"{scratch}/m", span).collect()
    trees = {}
    for tree, i, digest, _ in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] or 0, r[2])):
        trees.setdefault(tree, []).append(digest)
    subroots = [plain_proof(level, 0)[0] for level in trees.values()]
    presented = {digest: p for _, _, digest, p in rows}
    want = {}
    for k, level in enumerate(trees.values()):
        for at, leaf in enumerate(level):
            root, above = plain_proof(subroots, k)
            path = plain_proof(level, at)[1] + above
            folded = presented[leaf]
            for before, after in path:
                folded = h(before + folded + after)
            want[leaf] = (subroots[k], root, h("".join(b + a for b, a in path)), folded, folded == root)
            assert (folded == root) == (presented[leaf] == leaf)
    assert len(got) == len(rows) and {r["leaf"]: tuple(r)[2:] for r in got} == want


def test_empty_and_single_tables(spark, scratch):
    table = spark.createDataFrame([("s", 1, h("x"), h("x"))] * 2, "tree string, id long, digest string, presented string")
    assert merkle.prove_rows(table.limit(0), f"{scratch}/none").count() == 0
    alone = merkle.prove_rows(table.limit(1), f"{scratch}/one").first()
    assert alone["root"] == alone["subroot"] == alone["leaf"] == h("x") and alone["verified"] and alone["proof"] == h("")
    twice = merkle.prove_rows(table, f"{scratch}/two").collect()
    assert [r["root"] for r in twice] == [h(h("x") * 2)] * 2 and all(r["verified"] for r in twice)


def test_field_text_tells_nulls_from_texts(spark):
    rows = [(None, "ä", 5), ("-", None, None), ("", "1:a", -3)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string, c int").select(merkle.field_text("a", "b", "c")).collect()]
    assert got == ["-2:ä1:5", "1:---", "0:3:1:a2:-3"]
