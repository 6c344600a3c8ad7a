"""A Merkle manifest of a corpus: one hash vouches for every document, and a short proof ties each document to it.

Each source has a tree over its documents, and one more tree stands over the sources' subroots. A level is a table of
numbered nodes. Lag and lead columns at fixed offsets, masked by a node's slot and by the length of its run, give the
node its siblings, and the first child of each run hashes the parent. Windows span blocks of a few runs, so a source of
any size is spread over tasks. Texts are hashed where they are read and never move. All of this is built-in SQL.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.frames import column, with_positions
from closebell.operators.series import union_all
from closebell.operators.skew import join_skewed
from closebell.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
SIBLING_GROUPS_PER_BLOCK = 16
TOP_TREE = "all sources"
PROOF_TYPE = "array<struct<before:string,after:string>>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """The SHA-256 in hex of a row's fields. Each is ``-`` if null, else its length in bytes, ``:`` and its text."""
    values = (column(name).cast("string") for name in fields)
    framed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in framed))


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, fanout: int = FANOUT
) -> DataFrame:
    """All nodes of the trees, as a plain table to be stored with the corpus, best partitioned by ``level``.

    A node has a ``digest`` and a ``position`` among the ``width`` nodes of its ``tree`` and ``level``. Level 0 has a
    leaf for each row, by ``doc_id`` within its ``source``. Each run of ``fanout`` nodes is hashed into a parent, also a
    last run of fewer. The last node left is the source's subroot, and rises unchanged until all trees are done. The
    subroots, by source, are the lowest level of the top tree, which ends in the root.

    Null ids and the null source sort first, and a null field hashes unlike an empty one. Rows with one id sort by
    digest, and a repeated row is a leaf each time. Other columns are ignored. An empty table has no nodes.
    """
    if fanout < 2:
        raise ValueError(f"A parent needs room for at least two children, not {fanout}")
    leaves = docs.select(
        "doc_id", F.col("source").cast("string"), leaf_digest(fields).alias("digest")
    )
    levels = _build_tree_levels(
        leaves.withColumn("tree", _source_tree()), ["doc_id", "digest"], fanout
    )
    subroots = levels[-1].select("source", "digest", F.lit(TOP_TREE).alias("tree"))
    levels += _build_tree_levels(subroots, ["source"], fanout)
    nodes = union_all(
        nodes.withColumn("level", F.lit(level)) for level, nodes in enumerate(levels)
    )
    return nodes.withColumn("fanout", F.lit(fanout))


def manifest_root(manifest: DataFrame) -> str | None:
    """The one hash to publish; None for an empty corpus."""
    return manifest.agg(F.max_by("digest", "level")).first()[0]


def inclusion_proofs(manifest: DataFrame) -> DataFrame:
    """One row per leaf: ``doc_id``, ``source``, ``leaf``, ``subroot``, ``root`` and the ``proof``.

    A proof has a step for each hash on the way up to the root: the digests of the run's other nodes ``before`` and
    ``after`` the own one, concatenated.
    """
    leaves = _with_proofs(manifest.filter("level = 0"), manifest)
    return leaves.select("doc_id", "source", "leaf", "subroot", "root", "proof")


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_digest(proof: Column | str) -> Column:
    """The SHA-256 in hex of all siblings of a proof, from the leaf upwards and from left to right."""
    return _digest(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


def audit_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Check documents against a manifest. Returns its ``inclusion_proofs``, and a row for each document it lacks.

    ``folded_root`` is where the proof leads from the document of that id as it is now, and ``verified`` says that this
    is the root. The ``status`` is ``intact``, ``changed``, ``missing`` or ``unlisted``. Of several rows with one id, a
    leaf takes its own, or else the unknown row with the smallest digest; further unknown rows are unlisted. Copies of
    a row count once. A changed row without an id cannot be traced: it is unlisted, and its leaf is missing.
    """
    leaves = manifest.filter("level = 0")
    found = materialize(
        docs.select("doc_id", leaf_digest(fields).alias("digest")).distinct()
    )
    unknown = found.join(leaves.select("digest").distinct(), "digest", "left_anti")
    matched = join_skewed(
        leaves, found.select("digest", F.col("digest").alias("same")), "digest", "left"
    )
    matched = join_skewed(
        matched,
        unknown.groupBy("doc_id").agg(F.min("digest").alias("other")),
        "doc_id",
        "left",
    )
    matched = matched.select(
        *leaves.columns, F.coalesce("same", "other").alias("found_leaf")
    )

    verified = F.col("folded_root").eqNullSafe(F.col("root"))
    status = (
        F.when(F.isnull("found_leaf"), "missing")
        .when(verified, "intact")
        .otherwise("changed")
    )
    listed = _with_proofs(matched, manifest).withColumn(
        "folded_root", root_from_proof("found_leaf", "proof")
    )
    listed = listed.withColumns({"verified": verified, "status": status}).select(
        "doc_id",
        "source",
        "leaf",
        "subroot",
        "root",
        "proof",
        "folded_root",
        "verified",
        "status",
    )
    unlisted = unknown.join(
        matched.select(F.col("found_leaf").alias("digest")).distinct(),
        "digest",
        "left_anti",
    )
    return union_all(
        [
            listed,
            unlisted.selectExpr("doc_id", "false as verified", "'unlisted' as status"),
        ]
    )


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _source_tree() -> Column:
    return F.coalesce(F.concat(F.lit("source "), "source"), F.lit("no source"))


def _build_tree_levels(
    leaves: DataFrame, order: Sequence[str], fanout: int
) -> list[DataFrame]:
    """All levels of some trees, each a written table, up to the first that has one node per tree."""
    lowest = materialize(with_positions(leaves, ["tree"], order))
    levels = [lowest]
    width = lowest.agg(F.max("width")).first()[0] or 0
    while width > 1:
        first_children = _with_siblings(levels[-1], fanout).filter("slot = 0")
        parents = first_children.select(
            "tree",
            F.when(F.col("tree") != TOP_TREE, F.col("source")).alias("source"),
            F.when(F.col("width") > 1, _digest("digest", "after"))
            .otherwise(F.col("digest"))
            .alias("digest"),
            F.col("run").alias("position"),
            F.expr(f"(width + {fanout - 1}) div {fanout} as width"),
        )
        levels.append(materialize(parents))
        width = -(-width // fanout)
    return levels


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``before`` and ``after``, the digests of the other nodes of each node's run."""
    placed = nodes.selectExpr(
        "*",
        f"position div {fanout * SIBLING_GROUPS_PER_BLOCK} as block",
        f"position div {fanout} as run",
        f"position % {fanout} as slot",
        f"least({fanout}, width - position div {fanout} * {fanout}) as run_length",
    )
    block = "(partition by tree, block order by position)"
    lags = (
        f"if(slot >= {k}, lag(digest, {k}) over {block}, '')"
        for k in range(fanout - 1, 0, -1)
    )
    leads = (
        f"if(slot + {k} < run_length, lead(digest, {k}) over {block}, '')"
        for k in range(1, fanout)
    )
    return placed.selectExpr(
        "*",
        f"concat({', '.join(lags)}) as before",
        f"concat({', '.join(leads)}) as after",
    )


def _with_proofs(leaves: DataFrame, manifest: DataFrame) -> DataFrame:
    """Hand proofs down from the root. A node has few children, so no join has a hot key."""
    source_levels = F.when(F.col("tree") != TOP_TREE, F.col("level"))
    shape = manifest.agg(F.max("fanout"), F.max(source_levels), F.max("level")).first()
    fanout, subroot_level, root_level = shape if shape[0] else (FANOUT, 0, 1)

    above = manifest.filter(F.col("level") == root_level)
    above = above.withColumns(
        {
            "root": F.col("digest"),
            "subroot": F.lit(""),
            "proof": F.array().cast(PROOF_TYPE),
        }
    )
    for level in reversed(range(root_level)):
        if level == subroot_level:
            above = above.withColumns(
                {
                    "tree": _source_tree(),
                    "position": F.lit(0),
                    "subroot": F.col("digest"),
                }
            )
        nodes = _with_siblings(
            manifest.filter(F.col("level") == level) if level else leaves, fanout
        )
        parents = above.select(
            "tree", F.col("position").alias("run"), "subroot", "root", "proof"
        )
        # Siblings make the nodes far larger than their files suggest, and an outer join never broadcasts its kept side.
        nodes = nodes.join(parents, ["tree", "run"], "left")
        longer = F.array_prepend("proof", F.struct("before", "after"))
        above = nodes.withColumn(
            "proof", F.when(F.col("width") > 1, longer).otherwise(F.col("proof"))
        )
    return above.withColumnRenamed("digest", "leaf")
