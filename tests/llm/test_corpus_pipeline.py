import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, documents, prose
from wattloom.sources.workspace import materialize

LEAK = prose(2_001, 15)
LONG = prose(2_002, 600)
NOTICE = "All rights reserved."
CLEAN_ROWS = [(n, prose(n, 40)) for n in range(60)]
# "zorblax" is a synthetic stand-in for a toxic term.
TOXIC_ROWS = [(n, f"{prose(n, 40)} zorblax") for n in range(100, 130)]
INJECTED_ROWS = [
    (200, f"{prose(200, 30)}\n{NOTICE}"),
    (201, f"{prose(201, 30)}\n{NOTICE.upper()}"),
    (202, LONG),
    (
        203,
        LONG.replace(" ", "\n", 1).replace(LONG[2_099:2_130], "\n" + LONG[2_100:2_130]),
    ),
    (204, f"{prose(204, 30)} {LEAK}"),
]


def write_corpus(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    ids = [doc_id for doc_id, _ in CLEAN_ROWS + TOXIC_ROWS]
    labels = pa.table({"doc_id": ids, "toxic": [int(doc_id >= 100) for doc_id in ids]})
    pq.write_table(labels, data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [LEAK]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rows = CLEAN_ROWS + TOXIC_ROWS + INJECTED_ROWS + EDGE_CASE_ROWS
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = materialize(
            stage(spark, [*stage_dfs.values()][-1], data_dir), name
        )
    return stage_dfs


def get_dropped_ids(outputs, before, after):
    dropped = collect_multiset(outputs[before], "doc_id") - collect_multiset(
        outputs[after], "doc_id"
    )
    return {doc_id for (doc_id,) in dropped}


def test_each_stage_drops_only_expected_documents(outputs):
    assert get_dropped_ids(outputs, "input", "toxicity") == {
        doc_id for doc_id, _ in TOXIC_ROWS
    }
    assert get_dropped_ids(outputs, "toxicity", "line_dedup") == set()
    assert get_dropped_ids(outputs, "line_dedup", "near_dedup") == {
        203,
        901,
        902,
        905,
        None,
    }
    assert get_dropped_ids(outputs, "near_dedup", "decontamination") == {204}


def test_stages_preserve_schema_and_update_n_chars(outputs):
    *filtered_dfs, _ = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in filtered_dfs)
    deduped_row = outputs["decontamination"].filter("doc_id = 201").first()
    assert (deduped_row.text, deduped_row.n_chars) == (
        prose(201, 30),
        len(prose(201, 30)),
    )


def test_packing_preserves_total_token_count(outputs, plain_ids):
    texts = collect_multiset(outputs["decontamination"], "text").elements()
    n_tokens = sum(len(plain_ids(text)) for (text,) in texts)
    assert outputs["packing"].agg(F.sum("length")).first()[0] == n_tokens


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
