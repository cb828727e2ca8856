from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from kinfold.llm.queries import BYTE_VOCABULARY, fertility_verdicts
from kinfold.sources.scratch import spool
from tests.llm.samples import by_id, library_tokenizer, stored, tables
from tests.llm.test_pii import fixed_forms
from tests.llm.test_simhash import reference_components, reference_fingerprint


def decode_sequences(sequences_df) -> dict[int | None, str]:
    ids_by_doc = defaultdict(list)
    for row in sequences_df.orderBy("start").collect():
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    return {
        doc_id: library_tokenizer(BYTE_VOCABULARY).decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
    }


def test_each_stage_processes_previous_stage_output(spark):
    stage_dfs = [spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(spool(stage(spark, stage_dfs[-1], tables("sf0.01"))))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    docs, filtered, deduplicated, redacted = map(by_id, stage_dfs)

    assert filtered == [
        doc
        for doc, row in zip(docs, by_id(fertility_verdicts(spark, tables("sf0.01"))))
        if row["kept"]
    ]
    assert deduplicated == [
        filtered[root]
        for root in sorted(
            set(
                reference_components(
                    [reference_fingerprint(doc["text"]) for doc in filtered]
                )
            )
        )
    ]
    assert (
        len(docs) > len(filtered) > len(deduplicated) == len(redacted) > len(docs) / 2
    )
    for before, after in zip(deduplicated, redacted):
        assert not fixed_forms(after["text"]) and after["n_chars"] == len(after["text"])
        assert (before != after) == bool(
            fixed_forms(before["text"]) or "token = " in before["text"].lower()
        )
    assert decode_sequences(corpus_pipeline.run(spark, tables("sf0.01"))) == {
        doc["doc_id"]: doc["text"] for doc in redacted
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    text_a, text_b = [
        doc["text"] for doc in stored("documents", "sf0.01") if doc["lang"] == "en"
    ][:2]
    texts = [text_a, text_a, text_b, None, ""]
    columns = {
        "doc_id": [5, 5, None, 6, 7],
        "text": texts,
        "lang": pa.nulls(5, pa.string()),
    }
    pq.write_table(
        pa.table(
            columns | dict.fromkeys(["kept", "key", "spans", "ids", "length"], texts)
        ),
        tmp_path / "documents.parquet",
    )
    assert decode_sequences(corpus_pipeline.run(spark, str(tmp_path))) == {
        5: text_a,
        None: text_b,
    }


def test_empty_input_returns_no_sequences(spark, tmp_path):
    pq.write_table(
        pq.read_table(f"{tables()}/documents.parquet")[:0],
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
