"""Recommendations and the triples of the shop's tables against reference SQL."""

import os

import numpy as np
import pyarrow as pa
import pytest

from lakeworks.operators import triples
from lakeworks.plans import semantic
from lakeworks.plans.reference_sql import reference_sql
from tests.compare import check_against_sql, duck

FACTS = ["subject", "predicate", "object", "object_is_iri", "source"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_triples_of_tables(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no tables in {folder}")
    check_against_sql(semantic.lakehouse_triple_build(spark, tables), duck(tables),
                      reference_sql("lakehouse_triple_build"), FACTS)


def test_malformed_iris_are_not_written(spark, tiny_dir, scratch):
    with pytest.raises(ValueError, match="malformed IRI"):
        semantic.lakehouse_triple_build(spark, tiny_dir, base_iri="https://my company", target=f"{scratch}/t")
    assert not os.path.exists(f"{scratch}/t")


def test_built_triples_are_dealt_out_before_repeats_are_sought(spark):
    rows = spark.createDataFrame([("i1", "a", 1), ("i1", "a", 2), ("i2", None, 1)], "iri string, name string, n int")
    found = triples.distinct_built(triples.table_to_triples(rows, "Thing"))
    assert found.count() == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]
