"""Text operators against brute force, on small made-up texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import one_of_each_group, without_benchmark, without_repeats
from grossnet.llm.decontamination import find_benchmark_items
from grossnet.llm.fingerprints import fingerprint_versions
from grossnet.llm.mixing import mix_domains
from grossnet.llm.near_duplicates import near_duplicates
from grossnet.llm.neighbours import with_next_text
from grossnet.llm.quality import score_quality, train_quality
from grossnet.llm.repeated_passages import remove_repeated_passages
from grossnet.llm.toxicity import letter_runs, score_toxicity, train_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, word string"
ODD = [(900, None, "x"), (901, "", "x"), (902, " \n", None), (903, "one", "x")]


def _texts(n, size, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    return rng, words, [" ".join(rng.choices(words, k=size)) for _ in range(n)]


def _shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(spark):
    rng, words, (base,) = _texts(1, 60, 1)
    texts = []
    for _ in range(160):  # near copies on both sides of the threshold, in buckets of every kind
        copy = base.split()
        for at in rng.sample(range(60), rng.randint(0, 9)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + ODD
    sets = {i: _shingles(t) for i, t, _ in rows}
    root = {i: i for i in sets}
    for _ in sets:
        before = dict(root)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = near_duplicates(spark.createDataFrame(rows, DOCS), words=2).collect()
    assert {r.doc_id: r.component_id for r in found} == root
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passages_go_once(spark):
    _, _, (a, b, shared) = _texts(3, 30, 2)
    rows = [(1, f"{a} {shared}", "x"), (2, f"{shared} {b}", "x"), *ODD]
    left = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert left[1].n_removed == 0 and left[2].text == b and left[2].n_removed == 30
    assert left[900].text is None and left[903].text == "one"
    clashing = spark.createDataFrame(rows, DOCS).withColumnRenamed("word", "doc")
    assert remove_repeated_passages(clashing).columns == ["doc_id", "text", "doc", "n_words", "n_removed"]
    assert {r.doc_id: r.text for r in remove_repeated_passages(clashing).collect()} == {i: r.text for i, r in left.items()}


def test_benchmark_items_exact_and_near(spark):
    rng, words, texts = _texts(6, 80, 3)
    item = " ".join(rng.choices(words, k=50))
    near = item.split()
    near[25] = "changed"  # in the middle, so that no shifted window is as close
    rows = [(i, t, "x") for i, t in enumerate(texts)] + ODD
    rows += [(10, f"{texts[0]} {item.upper()} {texts[1]}", "x"), (11, f"{texts[2]} {' '.join(near)}", "x"), (12, " ".join(item.split()[:20]), "x")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = find_benchmark_items(spark.createDataFrame(rows, DOCS), items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(10, 7, 80), (11, 7, 80)]


def test_fingerprints_recover_changes(spark):
    _, _, (a, b) = _texts(2, 400, 4)
    rows = [(1, a, a), (2, a, a + "\nnew end"), (3, a, b), (4, None, "")]
    found = fingerprint_versions(spark.createDataFrame(rows, "doc_id long, text string, other string"), "text", ["other"], digests=True)
    same, edited, unlike, empty = sorted(found.collect())
    assert same.fingerprint == same.other_fingerprint and same.other_likeness == 1 and not same.other_changes
    assert 0 < len(edited.other_changes) <= 6 and edited.other_likeness > 0.95
    assert unlike.other_likeness < 0.1 and empty.other_likeness == 1


@pytest.mark.parametrize("first", [0, 2**61 + 1, -(2**62) - 1])
def test_next_text_follows_ids(spark, first):
    rows = [(first + i * 7 % 101, f"text {i * 7 % 101}", "x") for i in range(101)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.doc_id - first: r.next_text for r in with_next_text(spark.createDataFrame(rows, DOCS)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == {i: f"text {(i + 1) % 101}" for i in range(101)}


def test_mix_meets_targets(spark):
    rows = [(i, "the cat and the dog " * 20, "en") for i in range(30)] + [(100 + i, "der hund und die katze " * 20, "de") for i in range(10)]
    docs = spark.createDataFrame([*rows, *ODD], DOCS)
    found = mix_domains(docs, docs, {"en": 0.5, "de": 0.5}, domain_col="word").collect()
    tokens = {d: sum(r.tokens * r.rate * r.membership[d] for r in found) for d in ("en", "de")}
    assert tokens["en"] == pytest.approx(tokens["de"], rel=0.02)
    assert len(found) == 44 and all(r.copies >= 1 for r in found)


def test_mix_meets_targets_of_scarce_domains(spark):
    texts = {"en": "the cat and the dog ", "de": "der hund und die katze ", "fr": "le chien avec un chat ", "es": "el perro con una gata "}
    counts = {"en": 90, "de": 4, "fr": 4, "es": 2}
    docs = spark.createDataFrame([(1000 * k + i, texts[d] * 20, d) for k, d in enumerate(texts) for i in range(counts[d])], DOCS)
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    found = mix_domains(docs, docs, targets, domain_col="word").collect()
    tokens = {d: sum(r.tokens * r.rate * r.membership[d] for r in found) for d in targets}
    assert {d: t / sum(tokens.values()) for d, t in tokens.items()} == pytest.approx(targets, rel=0.02)
    with pytest.raises(ValueError, match="max_rate"):
        mix_domains(docs, docs, targets, domain_col="word", max_rate=10.0)


def test_quality_and_toxicity_on_new_texts(spark):
    rng, words, good = _texts(300, 60, 5)
    good = [f"{t.capitalize()}." for t in good]
    junk = [" ".join(f"{w}###" for w in t.split()) for t in good[:60]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good + junk)] + ODD, DOCS)
    quality = {r.doc_id: r.quality for r in score_quality(docs, train_quality(docs)).collect()}
    assert min(quality[i] for i in range(300)) > 0.5 > max(quality[i] for i in range(300, 360))
    # "zzzqk" stands in for an insult; the word is made up.
    rude = [" ".join(w if rng.random() > 0.1 else "zzzqk" for w in t.split()) for t in good]
    rows = [(i, t, "x") for i, t in enumerate(good + rude)]
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(600) if i % 3], "doc_id long, toxic int")
    texts = spark.createDataFrame(rows, DOCS)
    score = {r.doc_id: r.toxicity for r in score_toxicity(texts, train_toxicity(texts, labels)).collect()}
    right = [(score[i] >= 0.5) == (i >= 300) for i in range(0, 600, 3)]
    assert sum(right) > 0.9 * len(right)


def test_toxicity_learns_every_letter_run(spark):
    # Random letters, made up for the test: more than two million different runs.
    letters = np.random.default_rng(7).integers(97, 123, (100, 20_000, 6), dtype=np.uint8)
    letters[:, :, 5] = 32
    texts = [part.tobytes().decode() for part in letters]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic"))
    counted = [r.id for r in spark.range(100).where("pmod(xxhash64(id), 5) != 0").collect()]
    assert np.isin(letter_runs(pa.array([texts[i] for i in counted]))[0], model.runs).all()


def test_pipeline_stages_treat_documents_without_an_id_like_others(spark, tmp_path):
    _, _, (a, b, c, item) = _texts(4, 60, 6)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def left(stage, *rows):
        docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
        return sorted(((r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()), key=str)

    assert left(without_benchmark, (None, f"{a} {item}"), (None, b), (1, c)) == [(1, c), (None, b)]
    assert left(one_of_each_group, (None, a), (1, a), (None, b), (None, f"{b} end")) in ([(1, a), (None, b)], [(1, a), (None, f"{b} end")])
    assert left(without_repeats, (None, f"{a} {b}"), (1, a)) == [(1, a), (None, b)]
    # Unrelated documents that share an id both stay; one that holds a benchmark item goes alone.
    assert left(one_of_each_group, (5, a), (5, b), (5, b), (6, f"{c} end"), (7, c)) == sorted([(5, a), (5, b), (6, f"{c} end")], key=str)
    assert left(without_benchmark, (5, f"{a} {item}"), (5, b)) == [(5, b)]
