from collections import Counter

from corpus_pipeline import STAGES, main
from tests.helpers import make_df
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
)
from wryscope.execution import stored


def test_each_stage_processes_previous_stage_output(spark):
    texts = {doc_id: generate_prose(doc_id, 200) for doc_id in range(40)}
    # The email address is synthetic test data.
    texts |= {
        40: replace_random_words(texts[0], 2, 0),
        41: texts[1],
        42: f"{generate_prose(42)} jo@example.org",
        43: generate_prose(43, 9000),
    }
    texts |= dict(enumerate([*EDGE_CASE_TEXTS, "spam " * 500], start=50)) | {
        None: generate_prose(99)
    }
    rows = [
        (doc_id, text, None, None if doc_id in (2, 3, 43) else "web", 0, "x")
        for doc_id, text in texts.items()
    ]
    documents_df = make_df(spark, [*rows, rows[5]], f"{DOCUMENTS_SCHEMA}, kept string")
    results = {}
    for name, stage in STAGES:
        input_dtypes = documents_df.dtypes
        documents_df = stored(stage(spark, documents_df, ""))
        assert name == "packing" or documents_df.dtypes == input_dtypes
        results[name] = documents_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(44), 5, None])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(40), 42, 43, None])
    )
    for row in results["personal_data"]:
        assert row.text == texts[row.doc_id].replace(
            "jo@example.org", "[EMAIL]"
        ) and row.n_chars == len(row.text)
    assert id_counts["source_mixing"][43] >= 1 and len(
        id_counts["source_mixing"]
    ) < len(id_counts["personal_data"])
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == id_counts["source_mixing"]
    )
    assert all(
        row.offset + row.length <= 4096 and len(row.ids) == 4 * row.length
        for row in results["packing"]
    )


def test_cli_handles_empty_corpus(spark, tmp_path, monkeypatch):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(tmp_path), str(tmp_path / "packed")]
    )
    main()
    assert (
        spark.read.parquet(str(tmp_path / "packed"))
        .select("doc_id", "ids", "sequence_id")
        .collect()
        == []
    )
