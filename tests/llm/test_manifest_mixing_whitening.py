"""Manifest proofs, source mixing and whitening against plain versions, on rows built here."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import manifest, mixing
from tagpulse.llm.whitening import Spectrum, whiten


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over ``nodes`` and, for each, its joined siblings from the bottom up."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 16, len(nodes))) for at in range(0, len(nodes), 16)]
        for run, i in ((run, i) for run in runs for i in run):
            for leaf in below[i]:
                proofs[leaf] += "".join(nodes[j] for j in run if j != i)
        below = [sum((below[i] for i in run), []) for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("broadcast_nodes", [4096, 1])
def test_proofs_equal_a_plain_tree(spark, broadcast_nodes):
    sources = ["hot"] * 700 + [None] * 20 + ["", "one", "é"] + [f"s{i}" for i in range(20)]
    rows = [(i, source, f"text {i % 400}", "x") for i, source in enumerate(sources)]
    rows += [(None, "hot", None, None), (5, "hot", "text 5", "x"), (5, "hot", "text 5", "y")]
    docs = spark.createDataFrame(rows, "id BIGINT, source STRING, text STRING, tree STRING")
    leaf = manifest.leaf_digest(F.col("id"), F.col("text"))
    changed = F.when(F.col("id") % 3 == 0, F.sha2("text", 256))
    got = manifest.prove_rows(docs.select("*", leaf.alias("leaf"), changed.alias("presented")), broadcast_nodes).collect()

    leaves = sorted(((s is not None, (s or "").encode()), i is not None, i or 0, sha(field(i), field(t))) for i, s, t, _ in rows)
    groups = [[r[3] for r in group] for _, group in itertools.groupby(leaves, key=lambda r: r[0])]
    trees = [plain_tree(group) for group in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    want = sorted((leaf, subroot, proof + top) for group, (subroot, proofs), top in zip(groups, trees, above) for leaf, proof in zip(group, proofs))
    assert sorted((r["leaf"], r["subroot"], r["siblings"]) for r in got) == want
    assert {r["root"] for r in got} == {root}
    for r in got:
        assert (r["folded_root"] == root) == (r["id"] is None or r["id"] % 3 != 0)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "f" * 64, None)], "id INT, source STRING, leaf STRING, presented STRING")
    row = manifest.prove_rows(one).first()
    assert (row["subroot"], row["root"], row["folded_root"], row["siblings"]) == ("f" * 64, "f" * 64, "f" * 64, "")
    assert manifest.prove_rows(one.where("false")).count() == 0


def test_targets_fill_up_to_the_limit(spark):
    sources = spark.createDataFrame([(1, 10, 5), (2, 100, 2), (3, 1000, 1), (4, 0, 5)], "id INT, size BIGINT, weight INT")
    got = {r["id"]: r["target"] for r in mixing.share_out(sources).collect()}
    assert got == {1: 30.0, 2: 300.0, 3: 780.0, 4: 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    pick = np.random.default_rng(0)
    rows = [(i, pick.choice(["a", "b", "c", "d"], p=[0.05, 0.2, 0.7, 0.05]).item(), int(pick.pareto(1.2) * 40)) for i in range(4000)]
    rows += [(None, None, 50), (7, None, None), (7, "a", 3), (7, "a", 3)]
    docs = spark.createDataFrame(rows, "id BIGINT, source STRING, size INT").withColumn("target", F.lit("clash"))
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 3 for r in got)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))
    for _, group in itertools.groupby(sorted(got, key=lambda r: str(r["source"])), key=lambda r: r["source"]):
        group = list(group)
        taken, target = sum(r["copies"] * r["size"] for r in group), group[0]["target"]
        assert abs(taken - target) <= max(r["size"] for r in group)
        assert abs(sum(r["copies"] for r in group) - len(group) * target / group[0]["source_size"]) < 1 + 1e-9
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_copies_are_emitted_as_planned(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id INT, text STRING")
    mix = spark.createDataFrame([(1, 2), (2, 0)], "id INT, copies BIGINT")
    assert [tuple(r) for r in mixing.emit_copies(docs, mix).orderBy("copy").collect()] == [(1, "a", 1), (1, "a", 2)]


@pytest.mark.parametrize("seed,shape,most", [(0, (300, 12), 60), (1, (200, 20), 2), (2, (9, 12), 5), (3, (50, 3), 2**40)])
def test_rank_one_updates_give_the_scatter(seed, shape, most):
    vectors = np.random.default_rng(seed).integers(-most, most, shape)
    vectors[::5] = vectors[0]
    spectra = []
    for part in np.array_split(vectors, 3):
        spectra.append(Spectrum(shape[1]))
        for vector in part:
            spectra[-1].add(vector)
    first, *others = spectra
    for other in others:
        first.absorb(other)
    centred = vectors - vectors.mean(0)
    scatter = centred.T @ centred
    assert np.abs(first.vectors * first.values @ first.vectors.T - scatter).max() < 1e-12 * np.abs(scatter).max()
    assert np.abs(first.vectors.T @ first.vectors - np.eye(len(first.values))).max() < 1e-12


def test_whitening_equals_a_plain_decomposition(spark):
    vectors = (np.random.default_rng(4).normal(size=(400, 6)) * [50, 40, 30, 20, 10, 0]).astype(int) + 10**6
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1, vectors[0].tolist(), "x")] * 30
    odd = [(900, None, "x"), (901, [], "x"), (902, [1, None, 3, 4, 5, 6], "x"), (903, [1, 2], "x"), (None, vectors[3].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "id BIGINT, vector ARRAY<BIGINT>, n STRING")
    got = whiten(table, 16).toPandas()
    different = np.unique(vectors, axis=0)
    centred = different - different.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(different))
    assert set(got["component"]) == {1, 2, 3, 4, 5} and len(got) == 5 * (len(rows) + 1) and set(got["n"]) == {len(different)}
    for k, group in got[got["id"] >= 2].sort_values("id").groupby("component"):
        want = (vectors[2:] - different.mean(0)) @ axes[:, -k] / np.sqrt(values[-k])
        assert min(np.abs(group["whitened"] - want).max(), np.abs(group["whitened"] + want).max()) < 1e-9
        assert np.allclose(group["explained"], values[-k] / values.sum())
    exact = ((len(different) * vectors - different.sum(0)) ** 2).sum(1)
    assert (got[(got["component"] == 1) & (got["id"] >= 2)].sort_values("id")["deviation"] == exact[2:]).all()
    assert got["identity_error"].max() < 1e-9
    assert whiten(table.where("id = 0")).count() == 0 and whiten(table.where("false")).count() == 0
