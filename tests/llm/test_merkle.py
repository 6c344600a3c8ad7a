"""Test the Merkle manifest against reference trees built in pure Python. The modified documents are synthetic."""

import hashlib
from collections import defaultdict
from itertools import batched

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from closebell.llm import merkle, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("no_python_workers")

SCHEMA = pa.schema(
    zip(merkle.FIELDS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()))
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc: dict) -> str:
    values = (doc.get(name) for name in merkle.FIELDS)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, fanout))
    root, parent_proofs = reference_tree(
        [sha256_hex(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [{"before": "".join(siblings[:i]), "after": "".join(siblings[i + 1 :])}, *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]


def reference_proofs(docs: list[dict], fanout: int = merkle.FANOUT) -> list[dict]:
    by_source = defaultdict(list)
    for doc in sorted(
        docs,
        key=lambda doc: (
            doc["doc_id"] is not None,
            doc["doc_id"],
            reference_leaf_hash(doc),
        ),
    ):
        by_source[doc["source"]].append(
            {
                "doc_id": doc["doc_id"],
                "source": doc["source"],
                "leaf": reference_leaf_hash(doc),
            }
        )
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        reference_tree([row["leaf"] for row in by_source[source]], fanout)
        for source in sources
    ]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        row | {"subroot": subroot, "root": root, "proof": proof + subroot_proof}
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(by_source[source], proofs)
    ]


def make_documents_df(spark, docs: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(docs, SCHEMA)).repartition(3)


def make_document(
    doc_id: int | None, source: str | None = "web", text: str | None = "Text"
) -> dict:
    return {
        "doc_id": doc_id,
        "source": source,
        "lang": "en",
        "n_chars": len(text or ""),
        "text": text,
    }


@pytest.mark.parametrize("fanout", [5, 16])
def test_inclusion_proofs_match_reference(spark, fanout):
    source_sizes = {
        None: 3,
        "": 1,
        "no source": 2,
        merkle.TOP_TREE: 16,
        "Z": 17,
        "～": 256,
        "😀": 257,
        "hot": 600,
    }
    source_sizes |= {f"small {i}": 1 for i in range(9)}
    docs = [
        make_document(7 * i - 50, source)
        for source, size in source_sizes.items()
        for i in range(size)
    ]
    docs += (
        [make_document(1, "hot", text) for text in EDGE_CASE_TEXTS]
        + [make_document(None, "hot")] * 2
        + [make_document(13, "hot")] * 40
    )
    docs += [dict.fromkeys(merkle.FIELDS)]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("digest", "tree", "number", "position", "level", "a.b")
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = merkle.build_manifest(
            make_documents_df(spark, docs).withColumns(conflicting_columns),
            fanout=fanout,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = reference_proofs(docs, fanout)
    assert sorted(
        collect_sorted_rows(merkle.inclusion_proofs(manifest)), key=repr
    ) == sorted(expected, key=repr)
    assert merkle.manifest_root(manifest) == expected[0]["root"]


def test_single_document_root_equals_leaf_hash(spark):
    (row,) = collect_sorted_rows(
        queries.manifest_audit(
            make_documents_df(spark, [make_document(1)]),
            make_documents_df(spark, [make_document(1)]),
        )
    )
    leaf = sha256_hex("1:1", "3:web", "2:en", "1:4", "4:Text")
    assert list(row.values()) == [1, leaf, leaf, leaf, sha256_hex(), leaf, True]


def test_audit_against_stored_manifest_reports_status_per_document(spark, out):
    original_docs = [
        make_document(1),
        make_document(2),
        make_document(3),
        make_document(4),
        make_document(5, text=None),
        make_document(6, "news"),
        make_document(None),
    ]
    current_docs = [
        make_document(1),
        make_document(1),
        make_document(2, text="text"),
        make_document(4),
        make_document(4, text="forged"),
        make_document(5, text=""),
        make_document(6),
        make_document(7),
    ]
    merkle.build_manifest(make_documents_df(spark, original_docs)).write.parquet(
        out, partitionBy="level"
    )
    rows = collect_sorted_rows(
        merkle.audit_documents(
            make_documents_df(spark, [*current_docs, make_document(None)]),
            spark.read.parquet(out),
        ),
        "doc_id",
        "status",
    )
    assert [(row["doc_id"], row["status"]) for row in rows] == [
        (1, "intact"),
        (2, "changed"),
        (3, "missing"),
        (4, "intact"),
        (4, "unlisted"),
        (5, "changed"),
        (6, "changed"),
        (7, "unlisted"),
        (None, "intact"),
    ]
    assert all(row["verified"] == (row["status"] == "intact") for row in rows)
    node = reference_leaf_hash(make_document(2, text="text"))
    for step in rows[1]["proof"]:
        node = sha256_hex(step["before"], node, step["after"])
    assert rows[1]["folded_root"] == node != rows[1]["root"]


def test_empty_corpus_has_no_root(spark):
    manifest = merkle.build_manifest(make_documents_df(spark, []))
    assert merkle.manifest_root(manifest) is None
    assert [
        row["status"]
        for row in collect_sorted_rows(
            merkle.audit_documents(
                make_documents_df(spark, [make_document(1)]), manifest
            )
        )
    ] == ["unlisted"]
    with pytest.raises(ValueError, match="two children"):
        merkle.build_manifest(make_documents_df(spark, []), fanout=1)
