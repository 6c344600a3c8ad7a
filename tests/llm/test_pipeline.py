"""Test each stage of the corpus pipeline on synthetic documents."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from closebell.llm.queries import TOKENIZER
from closebell.llm.tokens import ID_TYPE, tokenizer_file
from closebell.session import materialize
from tests.llm.corpus import documents, generate_text
from tests.rows import values

BENCHMARK_ITEM = generate_text(100, 30)


def write_data_folder(data_dir, docs) -> str:
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, tmp_path, out, monkeypatch
):
    long_text = generate_text(0, 8_000)
    cases = [
        (0, long_text, "en"),
        (1, generate_text(1, 80, "äöüß"), "de"),
        (1, generate_text(1, 80, "äöüß"), "de"),
        (2, generate_text(2, 80), None),
        (None, generate_text(3, 80), "en"),
        (10, None, "en"),
        (11, "1 2 3", "en"),
        (12, generate_text(7, 80, "абвгдежзик"), None),
        (13, generate_text(8, 80, "qxzjkvwBCD0123456789"), None),
        (20, generate_text(4, 5), "en"),
        (21, generate_text(5, 80).replace(" ", " | "), "en"),
        (30, long_text, "en"),
        (31, f"{long_text} more", "en"),
        (40, f"{generate_text(6, 50)} {BENCHMARK_ITEM}", "en"),
    ]
    ids, texts, languages = map(list, zip(*cases))
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "kept", "matches", "document", "length")
    }
    docs = input_df = documents(spark, texts, ids, lang=languages).withColumns(
        conflicting_columns
    )
    data_dir = write_data_folder(tmp_path, docs)
    remaining_ids = set(ids)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 12, 13}, {20, 21}, {None, 30, 31}, {40}]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        remaining_ids = remaining_ids - dropped_ids
        assert docs.dtypes == input_df.dtypes and docs.exceptAll(input_df).isEmpty()
        assert set(values(docs, "doc_id")) == remaining_ids
    pieces = corpus_pipeline.run(spark, data_dir, out)
    assert values(pieces.filter("piece = 0"), "doc_id") == [0, 1, 2]
    assert pieces.filter("doc_id = 0").count() > 3

    # Completed stages must be skipped on a rerun: these stubs raise if called.
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, int) for name, _ in corpus_pipeline.STAGES]
    )
    sequences = dict(
        values(
            corpus_pipeline.write_training_data(spark, data_dir, out),
            "sequence_id",
            "ids",
        )
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in values(
        pieces, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        token_ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], ID_TYPE)[
            offset : offset + length
        ].tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    for doc_id, text in values(docs, "doc_id", "text"):
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_downstream_stages_handle_null_and_empty_texts_independently(spark, tmp_path):
    docs = documents(spark, [None, "", " \n", generate_text(0, 80)])
    data_dir = write_data_folder(tmp_path, docs)
    ids_per_stage = [
        values(stage(spark, docs, data_dir), "doc_id")
        for _, stage in corpus_pipeline.STAGES[1:]
    ]
    assert ids_per_stage == [[3], [0, 3], [0, 1, 2, 3], [0, 1, 2, 3]]


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    empty_df = documents(spark, [], lang=pa.array([], pa.string()))
    assert (
        corpus_pipeline.run(spark, write_data_folder(tmp_path, empty_df)).count() == 0
    )
