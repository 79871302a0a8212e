"""Operators on texts. All texts are made up for the tests."""

import os
import random
from zlib import crc32

import numpy as np
import pytest

from dinerlake.llm import bpe, language_id, near_duplicates, packing, repeated_lines, toxicity

DOCS = "doc_id long, text string, root string"
WORDS = [a + b for a in "ba ko li mu ne ro si tu".split() for b in "da fe gi ho ju ka lo mi".split()]


def words(n, seed):
    return random.Random(seed).choices(WORDS, k=n)


def shingles(text):
    w = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(docs, percent):
    """Least reachable doc_id by comparing all pairs."""
    sets = {d: shingles(t) for d, t in docs}
    root = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] > root[b]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_brute_force(spark, tmp_path):
    base = words(120, 1)
    docs = [(10, " ".join(base)), (3, " ".join(base).upper()), (4, ""), (5, None), (6, "one two"), (7, "one  two\n"), (8, "two one")]
    for i in range(40):
        changed = base[:]
        changed[3 * i % 120] = f"new{i}"
        docs.append((100 + i, " ".join(changed)))
    docs += [(200 + i, " ".join(words(80, i + 50))) for i in range(30)]
    df = spark.createDataFrame([(d, t, "extra") for d, t in docs], DOCS)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_documents(df, str(tmp_path)).collect()}
    assert {d: r.component_id for d, r in got.items()} == components(docs, 85)
    assert all(got[d].n_shingles == len(shingles(t)) for d, t in docs)
    assert all(r.kept == (d == r.component_id) for d, r in got.items())


@pytest.mark.parametrize("n_pairs, n_both", [(30, 1), (250, 6)])
def test_partners_are_found_among_documents_of_one_template(spark, tmp_path, n_pairs, n_both):
    """All texts are alike just below the threshold; only those that share a part of their ending reach it."""
    template, docs = words(164, 2), []
    for i in range(n_pairs):
        ending = [f"both{i}x{k}" for k in range(n_both)]
        docs += [(2 * i + j, " ".join(template + ending + [f"own{i}x{j}x{k}" for k in range(14)])) for j in range(2)]
    assert components(docs[:8], 85) == {d: d - d % 2 for d, _ in docs[:8]}
    df = spark.createDataFrame([(d, t, None) for d, t in docs], DOCS)
    got = near_duplicates.near_duplicate_documents(df, str(tmp_path)).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in docs}


def test_near_duplicates_of_an_empty_table_and_null_ids(spark, tmp_path):
    assert near_duplicates.near_duplicate_documents(spark.createDataFrame([], DOCS), str(tmp_path / "a")).count() == 0
    df = spark.createDataFrame([(None, "a b c", None), (1, "a b c", None), (1, "a b c", None)], DOCS)
    got = near_duplicates.near_duplicate_documents(df, str(tmp_path / "b")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def expected_lines(docs, least):
    """Delete what a later copy of a shortest long-enough run covers."""
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        lines = [(i, x.strip(" ")) for i, x in enumerate((text or "").split("\n")) if x.strip(" ")]
        gone = set()
        for p in range(len(lines)):
            n = next((n for n in range(1, len(lines) - p + 1) if sum(len(x.split()) for _, x in lines[p : p + n]) >= least), 0)
            run = tuple(x for _, x in lines[p : p + n])
            if n and run in seen:
                gone.update(i for i, _ in lines[p : p + n])
            elif n:
                seen.add(run)
        out[doc] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_repeated_lines_equal_brute_force(spark, tmp_path):
    rng = random.Random(5)
    pool = [" ".join(words(rng.randint(1, 9), 900 + i)) for i in range(12)]
    docs = [(i, "\n".join(rng.choice(["", *pool, *pool]) for _ in range(rng.randint(0, 25)))) for i in range(40)]
    docs += [(50, None), (51, ""), (None, docs[3][1])]
    df = spark.createDataFrame([(d, t, "kept") for d, t in docs], "doc_id long, text string, gone string")
    got = repeated_lines.delete_repeated_lines(df, str(tmp_path), min_words=12).collect()
    assert {r.doc_id: r.text for r in got} == expected_lines(docs, 12)
    assert {r.gone for r in got} == {"kept"}


def test_no_line_repeats(spark, tmp_path):
    df = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    assert {r.text for r in repeated_lines.delete_repeated_lines(df, str(tmp_path)).collect()} == {"a b", "c d"}
    assert repeated_lines.delete_repeated_lines(df.limit(0), str(tmp_path / "none")).count() == 0


def test_languages_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "vwxyz"}
    rows = []
    for i in range(120):
        lang = "ab"[i % 2] * 2
        rng = random.Random(i)
        rows.append((i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30)), lang))
    schema = "doc_id long, text string, lang string"
    models = language_id.learn(spark.createDataFrame([*rows[:90], (500, None, "aa"), (501, "abc", None)], schema))
    trial = [*rows[90:], (600, None, None), (601, "12 !?", None), (602, "日本語の文章です", None)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(trial, schema), models).collect()}
    assert all(got[d].lang_pred == lang and not got[d].rejected for d, _, lang in rows[90:])
    assert got[600].lang_pred == got[601].lang_pred == "und" and got[600].score == 0
    assert got[602].rejected and 0 <= got[602].score <= 1
    nothing = language_id.learn(spark.createDataFrame([], schema))
    assert {r.lang_pred for r in language_id.identify(spark.createDataFrame(rows[:3], schema), nothing).collect()} == {"und"}


def test_unlearned_texts_are_rejected_whatever_lengths_were_learned(spark):
    def text(letters, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(rng.choice([4, 20, 80, 300])))

    schema = "doc_id long, text string, lang string"
    learned = [(i, text("abcde", i), "aa") for i in range(200)]
    models = language_id.learn(spark.createDataFrame(learned, schema))
    trial = [(i, text("abcde", i), "aa") for i in range(200, 300)] + [(i, text("klmnopqrst", i), None) for i in range(300, 400)]
    got = language_id.identify(spark.createDataFrame(trial, schema), models, keep=["doc_id"]).collect()
    assert {r.doc_id for r in got if r.rejected and r.n_letters > 100} == {r.doc_id for r in got if r.doc_id >= 300 and r.n_letters > 100}
    assert not any(r.rejected for r in got if r.doc_id < 300)


def test_character_models_are_distributions():
    from dinerlake.llm.letters import GAP, grams, letter_codes

    data = np.frombuffer(b"abab abba baab", np.uint8)
    codes, begins, ends = letter_codes(data, np.array([0, len(data)]))
    keys, n = np.unique(grams(codes, language_id.ORDER)[begins[0] : ends[0]], return_counts=True)
    models = language_id.fit({"x": (keys, n)})
    context = keys[0] >> np.uint64(12) << np.uint64(12)
    every = context + np.arange(language_id.ALPHABET, dtype=np.uint64)
    assert np.exp(models.log_probabilities(every)).sum() == pytest.approx(1, abs=1e-3)
    assert GAP == 1


def test_toxic_words_and_stems_are_learned(spark):
    docs, labels = [], []
    for i in range(300):
        text = words(30, i)
        if i % 5 == 0:
            text[7] = ["zlorp", "grumfik" + WORDS[i % 64]][i % 2]
        docs.append((i, " ".join(text), None))
        labels.append((i, int(i % 5 == 0)))
    docs += [(900, None, None), (901, "", None)]
    df = spark.createDataFrame(docs, DOCS)
    model = toxicity.learn(df, spark.createDataFrame([*labels[:200], (200, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.score(df, model).collect()}
    assert [got[i].predicted for i, _ in labels[200:]] == [t for _, t in labels[200:]]
    assert got[900].score == got[901].score < 0.5
    assert toxicity.score(df, toxicity.learn(df, spark.createDataFrame([], "doc_id long, toxic int"))).where("score > 0").count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


ODD_TEXTS = ["", "It's IT'S ''s don't 12 3!?", "x<|endoftext|>Y <|startoftext|>", "ΑΣ Σ İ ẞ é 日本 😀", "a b\x1cc", "word " * 6000]


def test_encoding_equals_the_tokenizer_library(tokenizer_path):
    from tokenizers import Tokenizer

    library, encoder = Tokenizer.from_file(tokenizer_path), bpe.load_encoder(tokenizer_path)
    rng = random.Random(3)
    signs = ["'", "s", "t", "re", "ll", " ", "\n", "A", "é", "Σ", "1", "½", "!", "日", "😀", "<|", "<|endoftext|>", "\x00"]
    texts = ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(0, 25))) for _ in range(3000)]
    got = encoder.encode(texts)
    for i, want in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        ids = got.ids[got.begins[i] : got.begins[i + 1]]
        assert ids.tolist() == want.ids, texts[i]
        assert encoder.decode(ids) == library.decode(want.ids, skip_special_tokens=False)


def test_packing_is_gapless_and_holds_every_token(spark, tmp_path, tokenizer_path):
    encoder = bpe.load_encoder(tokenizer_path)
    texts = [*ODD_TEXTS, None, *(" ".join(words(n, n)) for n in range(1, 120))]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    packed = packing.pack(packing.token_pieces(df, encoder, 256, with_ids=True), str(tmp_path), 256)
    rows = packed.orderBy("sequence_id", "offset").collect()
    for before, row in zip([None, *rows], rows):
        follows = before is not None and before.sequence_id == row.sequence_id
        assert row.offset == (before.offset + before.length if follows else 0) and row.offset + row.length <= 256
        assert row.ids_crc32 == crc32(np.array(row.ids, "<u4").tobytes()) and len(row.ids) == row.length
    back = {}
    for row in sorted(rows, key=lambda r: r.piece):
        assert row.start == len(back.setdefault(row.doc_id, []))
        back[row.doc_id] += row.ids
    assert back == {i: [*encoder.encode([t or ""]).ids.tolist(), packing.END_ID] for i, t in enumerate(texts)}
    total = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= -(-total // 256) + 1
    assert packing.sequences(packed).selectExpr("sum(size(ids))").first()[0] == total


def test_the_fullest_combination_is_found():
    for seed in range(200):
        rng = random.Random(seed)
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        room = rng.randint(1, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= room}
        used = packing.fullest(counts, sorted(counts, reverse=True), room)
        assert sum(k * v for k, v in used.items()) == max(sums)
        assert all(n <= counts[x] for x, n in used.items())


def test_many_texts_of_one_template_equal_brute_force(spark, tmp_path):
    rng = random.Random(6)
    base = words(140, 9)
    docs = []
    for i in range(300):
        text = base[:]
        for at in rng.sample(range(140), rng.randint(0, 6)):
            text[at] = rng.choice(WORDS)
        docs.append((i, " ".join(text)))
    df = spark.createDataFrame([(d, t, "extra") for d, t in docs], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_documents(df, str(tmp_path)).collect()}
    assert got == components(docs, 85)
