"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from made_up_texts import WORDS, no_docs, odd_texts, prose, table

import corpus_pipeline
from innsure.llm.components import connected_components
from innsure.llm.jaccard_join import ORDER_BITS, CountTree, _across_clusters, _runs, counts_of, point, similar, similar_documents

__all__ = ["no_docs"]


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in texts}
    keys = sorted(texts)
    for a in keys:
        for b in keys:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


def made_up_copies(seed: int) -> list[str | None]:
    """Chains of copies, each changed a little more, among texts that share a passage."""
    pick, texts = random.Random(seed), []
    passage = prose(99, 60)
    for base in range(12):
        words = prose(seed * 100 + base, pick.choice([6, 30, 120, 400])).split()
        for _ in range(pick.choice([1, 2, 9])):
            texts.append(" ".join([*words, passage] if base % 3 == 0 else words))
            for _ in range(max(1, len(words) // 60)):
                words[pick.randrange(len(words))] = pick.choice(WORDS) + "x" * pick.randrange(3)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed):
    texts = odd_texts() + made_up_copies(seed)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts).repartition(4)).collect()}
    assert found == plain_groups(dict(enumerate(texts)))


def test_rows_without_a_key_link_others(spark):
    """Made up for the test: each text is near the next one only, and every second has no key."""
    words, texts = prose(7, 200).split(), []
    for k in range(7):
        texts.append(" ".join(words))
        words[k * 25 : k * 25 + 3] = [f"new{k}"] * 3
        words[k * 25 + 12] = f"new{k}"
    expected = plain_groups(dict(enumerate(texts)))
    assert {c for _, c in expected.values()} == {0}
    keys = [1, None, 3, None, 5, None, 7]
    rows = [(k, t) for k, t in zip(keys, texts, strict=True)] + [(None, texts[3])] * 3
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.component_id for r in found} == {1} and len(found) == len(rows)


def test_no_documents(no_docs):
    assert similar_documents(no_docs).count() == 0


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, n, dtype=np.uint64)) for n in rng.integers(5, 300, 200)]
    tree = CountTree(counts_of(np.stack([point(s) for s in sets])), np.array([len(s) for s in sets]), 75)
    for k, s in enumerate(sets):
        near = np.sort(np.concatenate([s[len(s) // 10 :], rng.integers(0, 2**63, len(s) // 20, dtype=np.uint64)]))
        assert k in tree.search(counts_of(point(near)), len(near)) and similar(near, s, 75)


def test_runs_are_cut_into_blocks(spark):
    texts = [f"{prose(1, 200)} {prose(k, 10)}" for k in range(2, 42)] * 2
    docs = table(spark, texts).selectExpr("doc_id as key", "text").repartition(3)
    rows = _runs(docs, np.zeros(1 << ORDER_BITS, np.int64), 5, 75, block_sets=7).collect()
    sizes = Counter((r.shingle, r.block) for r in rows)
    assert max(sizes.values()) == 7 and max(Counter(r.shingle for r in rows).values()) == 40
    assert len({(r.shingle, r.set_id) for r in rows}) == len(rows)


def test_blocks_lose_no_link_between_clusters(spark):
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) < 0.95], rng.integers(0, 2**63, rng.integers(0, 40), dtype=np.uint64)])) for _ in range(60)]
    sets = sorted(sets + [rng.integers(0, 2**63, 190, dtype=np.uint64) for _ in range(10)], key=len)
    clusters = [0 if k % 3 else k // 9 + 1 for k in range(len(sets))]
    points = spark.createDataFrame([(k, bytearray(point(s).tobytes())) for k, s in enumerate(sets)], "set_id long, point binary")

    def pairs(block_sets: int) -> set[tuple[int, int]]:
        rows = [(7, k, len(s), 1000, k // block_sets, clusters[k]) for k, s in enumerate(sets)]
        runs = spark.createDataFrame(rows, "shingle long, set_id long, n long, most long, block long, cluster long")
        return {(r.a, r.b) for r in _across_clusters(runs, points, 75).collect()}

    found = pairs(6)
    linked = {(a, b) for a in range(len(sets)) for b in range(a) if clusters[a] != clusters[b] and similar(np.sort(sets[a]), np.sort(sets[b]), 75)}
    assert found == pairs(1000) and len(linked) > 100
    assert linked <= {(max(pair), min(pair)) for pair in found} and all(clusters[a] for a, _ in found)


def test_components_of_random_links(spark, scratch):
    pick = random.Random(5)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(1000, 1040)]
    group = {x: x for link in links for x in link}
    for a, b in links * 2:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if g == old else g for k, g in group.items()}
    found = connected_components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/links")
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.node: r.component for r in found.collect()} == {k: group[k] for k in linked}


def test_pipeline_drops_what_each_stage_rejects(spark, tmp_path):
    texts = [None, "12", *[prose(k, 300) for k in range(1, 9)], prose(3, 300) + "the end", "too short"]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(texts[5].split()[20:60]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(2, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {2, 3, 4, 6, 7, 8, 9}


def test_pipeline_keeps_columns_named_like_its_own(spark, tmp_path):
    rows = [(1, prose(1, 300), "en", 7, "a", False, "x", 3), (2, "too short", "en", 8, "b", True, "y", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long, rule string, kept boolean, _words string, corpus_row long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert [tuple(r) for r in docs.select("doc_id", "text", "lang", "n_words", "rule", "kept", "_words", "corpus_row").collect()] == [rows[0]]


def test_pipeline_judges_rows_without_an_id_of_their_own(spark, tmp_path):
    passage = " ".join(prose(50, 300).split()[20:60])
    texts = [(None, prose(1, 300)), (None, prose(2, 310)), (5, prose(3, 320)), (5, prose(3, 320)), (6, prose(4, 330)), (6, f"{prose(5, 340)} {passage}"), (None, prose(4, 330)), (None, "12")]
    spark.createDataFrame([(k, t, "en") for k, t in texts], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([texts[k] for k in (0, 1, 2, 4)], key=str)
