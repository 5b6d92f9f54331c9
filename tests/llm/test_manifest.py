"""The Merkle manifest against a plain restatement, over made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from strata.llm import manifest
from texts import no_documents, odd_documents


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def grown(leaves):
    """The root and each leaf's siblings, level by level."""
    row, at, siblings = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(row) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 3
            siblings[leaf] += "".join(row[first:i] + row[i + 1 : first + 3])
        row, at = [digest(*row[i : i + 3]) for i in range(0, len(row), 3)], [i // 3 for i in at]
    return row[0], siblings


def expected(rows):
    """(id, siblings up to the root of all) for each row, and that root."""
    groups = {}
    for group, order, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((order, leaf))
    trees = [grown([leaf for _, leaf in rows]) for rows in groups.values()]
    root, tops = grown([top for top, _ in trees])
    found = [(order, s + top) for (_, siblings), top, rows in zip(trees, tops, groups.values()) for (order, _), s in zip(rows, siblings)]
    return sorted(found, key=repr), root


def test_proofs_match_a_plain_tree(spark):
    """Groups of 1 to 800 rows, one without a name, and rows whose columns are named like inner ones."""
    ids = spark.range(900).withColumnRenamed("id", "doc_id")
    source = F.when(F.col("doc_id") < 800, "hot").when(F.col("doc_id") < 830, F.concat(F.lit("é"), F.col("doc_id") % 7)).when(F.col("doc_id") > 890, "Z")
    rows = ids.withColumn("source", source).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("source")))
    rows = rows.withColumns({"tree": F.lit(1), "place": F.lit("p"), "digest": F.lit(None).cast("int")})
    built = manifest.build(rows)
    folded = manifest.fold(F.col("leaf"), F.col("siblings"), F.col("turns"))
    proofs = built.proofs().withColumn("folded", folded).collect()
    want, root = expected([(r["source"], r["doc_id"], r["leaf"]) for r in rows.collect()])
    assert sorted([(r["doc_id"], r["siblings"]) for r in proofs], key=repr) == want
    assert {r["folded"] for r in proofs} == {root} == {built.root}
    assert {(r["tree"], r["place"], r["digest"]) for r in proofs} == {(1, "p", None)}


def test_odd_rows_and_changes(spark):
    docs = odd_documents(spark)
    fields = [F.col(c) for c in ("doc_id", "source", "text")]
    rows = docs.select("doc_id", "source", manifest.row_digest(*fields).alias("leaf"), manifest.row_digest(*fields[:2], F.upper("text")).alias("changed"))
    built = manifest.build(rows)
    proofs = built.proofs()
    assert proofs.count() == docs.count()
    verified = manifest.fold(F.col("changed"), F.col("siblings"), F.col("turns")) == built.root
    assert proofs.where(verified != (F.col("changed") == F.col("leaf"))).isEmpty()

    empty = manifest.build(no_documents(spark).select("doc_id", "source", F.lit("").alias("leaf")))
    assert empty.root is None and empty.proofs().isEmpty()


def test_storage_order():
    """Cut at half height: of four levels, the upper two come first, then nine trees of the lower two."""
    at = manifest.addresses(4)
    assert [a.tolist() for a in at[:2]] == [[0], [1, 2, 3]]
    assert at[2].tolist() == list(range(4, 40, 4))
    assert sorted(i for a in at for i in a.tolist()) == list(range(40))
