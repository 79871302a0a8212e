"""The manifest against a plain construction of the same trees. All rows are made up for the tests."""

from hashlib import sha256

import pytest

from dinerlake.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars int, text string, received string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*row[:4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """(root, siblings of each node level by level)"""
    proofs = [[] for _ in nodes]
    own = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for low in own[i]:
                    proofs[low] += [([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i])]
        own = [[low for i in run for low in own[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    for own in by_source.values():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    trees = [tree([leaf(r, r[4]) for r in by_source[s]]) for s in names]
    root, outer = tree([t[0] for t in trees])
    out = {}
    for s, (subroot, proofs), above in zip(names, trees, outer):
        for r, proof in zip(by_source[s], proofs):
            node = leaf(r, r[5])
            for before, after in proof + above:
                node = digest(*before, node, *after)
            siblings = "".join(x for before, after in proof + above for x in before + after)
            out[r[0]] = (leaf(r, r[4]), subroot, root, siblings, node, node == root)
    return out


@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_equals_a_plain_tree(spark, tmp_path, levels):
    rows = [(7 * i % 101, "hot", "en", i, f"línea {i}\nzwei", f"línea {i}\nzwei" if i % 2 else f"línea {i}zwei", "x") for i in range(95)]
    rows += [(200 + i, f"s{i % 4}", None, None, None, None, "x") for i in range(9)]
    rows += [(300, None, "de", 0, "", "", "x"), (301, "", "de", 0, "a" * 100_000, "a", "x"), (None, "s1", "de", 1, "b", "b", "x")]
    df = spark.createDataFrame(rows, DOCS)
    got = merkle.manifest(df, str(tmp_path), {"text": "received"}, levels).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof, r.folded_root, r.verified) for r in got} == expected(rows)
    assert all(merkle.fold(r.leaf, r.proof, r.steps) == r.root for r in got)


def test_one_row_repeated_rows_and_no_rows(spark, tmp_path):
    row = (1, "a", "en", 1, "x", "x", "r")
    (got,) = merkle.manifest(spark.createDataFrame([row], DOCS), str(tmp_path / "one")).collect()
    assert got.leaf == got.subroot == got.root == leaf(row, "x") and got.proof == "" and got.verified
    copies = merkle.manifest(spark.createDataFrame([row] * 5, DOCS), str(tmp_path / "copies")).collect()
    assert len(copies) == 5 and {r.root for r in copies} == {tree([leaf(row, "x")] * 5)[0]} and all(r.verified for r in copies)
    assert merkle.manifest(spark.createDataFrame([], DOCS), str(tmp_path / "none")).collect() == []
