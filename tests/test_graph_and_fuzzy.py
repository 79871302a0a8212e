"""Connected components and trigram pairs against brute-force versions."""

import itertools
import random
import tempfile

from pyspark.sql import functions as F

from dinerlake.operators.components import connected_components, linked_components, pair_node
from dinerlake.operators.fuzzy import similar_name_pairs, trigrams


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    # A long chain, a star around one hot node, and random extra edges.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 40)]
    edges += [("n050", nodes[i]) for i in range(51, 90)]
    edges += [tuple(rng.sample(nodes[90:], 2)) for _ in range(25)]
    edges += [("n005", "n005")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.root for r in connected_components(df, tempfile.mkdtemp(prefix="cc-")).collect()}
    in_edges = {x for e in edges for x in e if e[0] != e[1]}
    want = brute_components([e for e in edges if e[0] != e[1]], sorted(in_edges))
    assert got == want


def test_linked_components_on_records(spark):
    # Made-up listings: r1-r2 share a phone, r2-r3 share a name and address,
    # r4 has neither link, r5 and r6 are one entity with only a name.
    rows = [
        ("r1", "id-c", True, "+14165550101", "a", "x"),
        ("r2", "id-b", True, "+14165550101", "b", "y"),
        ("r3", "id-a", False, None, "b", "y"),
        ("r4", "id-d", False, None, None, None),
        ("r5", "id-e", False, None, "solo", None),
        ("r6", "id-e", False, None, "solo", None),
    ]
    keyed = spark.createDataFrame(
        rows, "raw_id string, restaurant_id string, phone_valid boolean, phone_e164 string, name_clean string, address_clean string"
    )
    got = {r.raw_id: (r.component_id, r.component_size) for r in linked_components(keyed, tempfile.mkdtemp(prefix="lc-")).collect()}
    assert got == {"r1": ("id-a", 3), "r2": ("id-a", 3), "r3": ("id-a", 3), "r4": ("id-d", 1), "r5": ("id-e", 2), "r6": ("id-e", 2)}


def py_trigrams(text):
    import regex

    grams = set()
    for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()):
        if w:
            p = "  " + w + " "
            grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


def test_trigrams_match_python(spark):
    names = ["Pizza Place", "café  juniper", "A-1 diner", "金龍 eatery", "x"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", trigrams(F.col("n")).alias("g"))
    for r in df.collect():
        assert set(r.g) == py_trigrams(r.n)


def test_similar_pairs_match_all_pairs(spark):
    # Made-up names: spelling variants, shared words and unrelated names.
    names = ["pizza place", "pizza  place", "pizza palace", "the pizza place", "noodle bar", "noodle bar & grill",
             "noodle house", "café juniper bakery", "cafe juniper bakery", "sushi go", "sushi-go", "a", "b"]
    golden = spark.createDataFrame([(n,) for n in names] + [("pizza place",)], "canonical_name string")
    for threshold in (0.5, 0.8):
        got = {(r.name_a, r.name_b): round(r.similarity, 9)
               for r in similar_name_pairs(golden, threshold, workdir=tempfile.mkdtemp(prefix="fz-")).collect()}
        want = {}
        for a, b in itertools.combinations(sorted(set(names)), 2):
            ga, gb = py_trigrams(a), py_trigrams(b)
            s = len(ga & gb) / len(ga | gb)
            if s >= threshold:
                want[(a, b)] = round(s, 9)
        assert got == want, threshold


def test_name_and_address_nodes_are_short(spark):
    df = spark.sql("SELECT 'noodle bar' name_clean, '5 Bay St' address_clean").select(pair_node().alias("node"))
    assert len(df.first().node) == 33
