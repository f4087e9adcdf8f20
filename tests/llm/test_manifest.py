"""Merkle trees of tables against a plain tree."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clicklens.llm import manifest


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves, fan_out):
    """The root of a list of leaves, and the siblings of each leaf by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
        for leaf, node in enumerate(at):
            run, place = runs[node // fan_out], node % fan_out
            paths[leaf].append(("".join(run[:place]), "".join(run[place + 1 :])))
            at[leaf] = node // fan_out
        level = [H(*run) for run in runs]
    return level[0], paths


@pytest.mark.parametrize("fan_out, levels", [(2, 7), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fan_out, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    r = random.Random(4)
    sizes = {"en": 45, "é": 17, "z": 1, None: 8, "": 3, "de": 16}
    rows = [(r.randrange(-500, 500), lang, r.choice([None, "", "a:b", "日本 é"]), "clash") for lang, n in sizes.items() for _ in range(n)]
    rows += [rows[0]] * 5 + [(None, "en", "x", "clash"), (None, None, None, "clash")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string, size string")
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: H(*map(field, row[:3]))
    groups = sorted({row[1] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    members = {g: sorted((row for row in rows if row[1] == g), key=order) for g in groups}
    trees = {g: tree([leaf(row) for row in members[g]], fan_out) for g in groups}
    root, upper = tree([trees[g][0] for g in groups], fan_out)
    want = [(row[0], leaf(row), trees[g][0], root, trees[g][1][i] + upper[n]) for n, g in enumerate(groups) for i, row in enumerate(members[g])]
    changed = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.table_manifest(df, ["doc_id", "lang", "text"], id_column="doc_id", group_column="lang", received={"text": changed}, fan_out=fan_out)
    got = [(x.doc_id, x.leaf, x.subroot, x.root, [tuple(s) for s in x.path]) for x in found.collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    tampered = [row for row in rows if row[0] is not None and row[0] % 3 == 0 and row[2] is not None]
    assert found.where("not verified").count() == len(tampered) and found.where("verified").count() == len(rows) - len(tampered)
    proofs = sorted(x[0] for x in found.select(manifest.proof_hash(F.col("path"))).collect())
    assert proofs == sorted(H(*(a + b for a, b in w[4])) for w in want)


def test_an_empty_table_and_a_single_row(spark):
    df = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    make = lambda rows: manifest.table_manifest(rows, ["doc_id", "text"], id_column="doc_id", group_column="lang").collect()
    assert make(df.limit(0)) == []
    (only,) = make(df)
    assert only.leaf == only.subroot == only.root == H("1:1", "1:a") and only.path == [] and only.verified
