"""The manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from netusage.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def h(*inputs: str) -> str:
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, _ = row
    sized = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*sized)


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes, and the partners of each on its way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for side, other in ((i, i + 1), (i + 1, i)):
                for m in members[side]:
                    proofs[m].append(nodes[other])
        members = [sum(members[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows: list[tuple], changed: set) -> list[tuple]:
    by_lang: dict = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([x[2] for x in sorted(by_lang[lang])]) for lang in langs]
    root, upper = tree([t[0] for t in trees])
    found = []
    for lang, (subroot, proofs), over in zip(langs, trees, upper, strict=True):
        for (known, doc_id, node), proof in zip(sorted(by_lang[lang]), proofs, strict=True):
            found.append((doc_id if known else None, node, subroot, root, h(*proof, *over), doc_id not in changed or not known))
    return found


def collected(result) -> list[tuple]:
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "verified"]
    return [tuple(r) for r in result.select(*names).collect()]


def key(row: tuple) -> str:
    return repr(row)


def test_manifest_equals_a_plain_tree(spark):
    ids = [0, 1, 5, 63, 64, -1, -64, 70_000, 2**40, -(2**62), 2**63 - 1]
    rows = [(i, f"text {i}", "en", "web", i % 9, "") for i in ids]
    rows += [(i, "short" * (i % 3), "dé", None, None, "") for i in range(200, 237)]
    rows += [(9, "only one", "fr", "web", 8, ""), (10, None, None, None, 3, ""), (11, "", None, "ü", 0, "")]
    changed = {5, 63, 9, 10}
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    n_chars = F.when(F.col("doc_id").isin(*changed), F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    # Small arrays of slots, so that several levels of them are needed.
    result = manifest.verified_manifest(docs, {"n_chars": n_chars}, levels=2)
    assert sorted(collected(result), key=key) == sorted(expected(rows, changed), key=key)


def test_repeated_and_missing_ids_have_their_place(spark):
    rows = [(7, "same row", "en", "web", 8, "")] * 3 + [(7, f"other {i}", "en", "web", 8, "") for i in range(5)]
    rows += [(None, f"no id {i}", "en", "web", 8, "") for i in range(70)] + [(8, "last", "en", "web", 4, "")]
    result = manifest.verified_manifest(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(collected(result), key=key) == sorted(expected(rows, set()), key=key)


def test_manifest_of_nothing_is_empty(spark):
    assert manifest.verified_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
