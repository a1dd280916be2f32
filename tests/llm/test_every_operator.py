"""Contract tests for all operators: output columns, empty input and physical plans."""

import re

import pytest

from netsluice.llm import (
    credentials,
    decontamination,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    sharding,
    substrings,
    toxicity,
)
from netsluice.llm.corpus import with_document_key, unnest_row
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    in_order,
    edge_case_rows,
)
from tests.support import collect_rows

OPERATORS = {
    "credentials": credentials.find_credentials,
    "decontamination": lambda docs_df: decontamination.mark_contaminated(
        docs_df, docs_df.selectExpr("doc_id AS item_id", "text")
    ),
    "licenses": licenses.find_licenses,
    "lines": lines.remove_repeated_lines,
    "mixing": lambda docs_df: mixing.plan_mix(
        docs_df, mixing.cyclic_weights(docs_df, [1])
    ),
    "near_duplicates": near_duplicates.group_near_duplicates,
    "quality": quality.apply_quality_rules,
    "sharding": sharding.assign_shards,
    "substrings": substrings.remove_repeated_passages,
    "toxicity": lambda docs_df: toxicity.score_toxicity(
        docs_df,
        toxicity.train_toxicity_model(
            docs_df, docs_df.selectExpr("doc_id", "1 AS toxic")
        ),
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_and_unique_columns(spark, name):
    docs_df = make_documents_df(spark, [])
    result_df = OPERATORS[name](docs_df)
    column_names = [column.lower() for column in result_df.columns]
    assert result_df.collect() == []
    assert len(column_names) == len(set(column_names)) and set(column_names) > {
        column.lower() for column in docs_df.columns
    }


@pytest.mark.parametrize("name", ["mixing", "quality"])
def test_native_operators_have_no_python_in_physical_plans(
    spark, name, monkeypatch, capsys
):
    docs_df = spark.range(9).selectExpr(
        "id AS doc_id",
        "repeat('a ', id) AS text",
        "string(id % 2) AS lang",
        "string(id % 3) AS source",
    )
    original_write = type(docs_df).write
    monkeypatch.setattr(
        type(docs_df),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    OPERATORS[name](docs_df).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )


def test_keys_are_unique_and_ordered_by_id_and_extra_columns_are_preserved(spark):
    keyed_df = with_document_key(make_documents_df(spark, edge_case_rows())).orderBy(
        "key"
    )
    assert collect_rows(keyed_df.select("key", "row.doc_id")) == [
        (key, row[0]) for key, row in enumerate(in_order(edge_case_rows()))
    ]
    first_row = unnest_row(keyed_df, size="key").first().asDict()
    assert first_row["size"] == 0 and [
        name for name in CONFLICTING_COLUMNS if first_row.get(name) != "extra"
    ] == ["Size"]
