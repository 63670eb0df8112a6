"""The Merkle manifest against a plain computation of the same trees."""

import hashlib

from pyspark.sql import functions as F

from wardlake.llm.manifest import fold_proof, leaf_digest, merkle_manifest, proof_digest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(digests):
    """The root of a tree and each leaf's sibling digests, joined from the leaf upwards."""
    level, members, proofs = list(digests), [[i] for i in range(len(digests))], [""] * len(digests)
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for node in run:
                for leaf in members[node]:
                    proofs[leaf] += "".join(level[other] for other in run if other != node)
        members = [[leaf for node in run for leaf in members[node]] for run in runs]
        level = [_sha("".join(level[node] for node in run)) for run in runs]
    return level[0], proofs


def _value(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_equals_plain_trees(spark):
    # Made-up rows: one group of over 4,096, groups of 1, 16, 17 and 257, NULLs and repeated rows.
    sizes = {"hot": 4300, "one": 1, None: 16, "é": 17, "z": 257, "Z": 2}
    rows = [(i, group, f"text {i}") for group, size in sizes.items() for i in range(size)]
    rows += [(None, "z", None), (5, "z", "text 5"), (5, "z", "text 5"), (5, "z", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, root string")
    leaves = docs.withColumn("leaf", leaf_digest(["doc_id", "source", F.col("root")]))
    found = merkle_manifest(leaves.repartition(5)).select(
        "doc_id", "source", "leaf", "subroot", "root", proof_digest("proof"), fold_proof("leaf", "proof"),
        fold_proof(F.sha2("leaf", 256), "proof")).collect()

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _sha("".join(map(_value, row)))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, above = _tree([trees[g][0] for g in order])
    expected = [(i if known else None, g, leaf, trees[g][0], root, _sha(proof + above[k]), root)
                for k, g in enumerate(order) for (known, i, leaf), proof in zip(sorted(groups[g]), trees[g][1])]
    # Equal rows are interchangeable, so their proofs may be dealt to them in any order.
    assert sorted(map(str, (tuple(r)[:7] for r in found))) == sorted(map(str, expected))
    assert all(r[7] != root for r in found)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, source string").withColumn("leaf", leaf_digest(["doc_id"]))
    only = merkle_manifest(docs).first()
    assert only.leaf == only.subroot == only.root == _sha("1:1") and only.proof == []
    assert merkle_manifest(docs.limit(0)).collect() == []
