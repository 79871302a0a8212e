"""Spelling variants against comparing all words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from dinerlake.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def expected(texts):
    lower = str.maketrans({i: i + 32 for i in range(65, 91)})
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return out


def test_variants_equal_comparing_all_words(spark, tmp_path):
    rng = random.Random(3)
    base = ["restaurant", "Élégant", "aaaaaaa", "banana", "bananas", "straße", "a" * 41, "qu" * 30, "ab" * 20]
    base += ["".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(60)]
    words = []
    for w in base:
        words += [w] * 130
        for _ in range(6):
            i = rng.randrange(len(w) + 1)
            variant = w[:i] + rng.choice(["", "x", "É"]) + w[i + rng.randint(0, 1) :]
            words += [variant] * rng.choice([4, 5, 26])
            words += [variant[1:]] * 5
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "x" * 50_000, "1 2 ÷×", "short"] + ["y" * 3000] * 5 + ["y" * 2999] * 5
    df = spark.createDataFrame([(1, t, "w") for t in texts], "doc_id long, text string, word string")
    got = spelling.spelling_variants(df, str(tmp_path)).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(texts)
    assert len(got) == len({r.word for r in got})


def test_no_texts(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(df, str(tmp_path)).collect() == []
