"""Column assertions on small starter models and the declared-check runner."""

from __future__ import annotations

import pytest

from surveylake.operators import quality
from surveylake.operators.models import apply_answer_mappings, filter_equals, filter_not_null, model_rows_of, union_all


@pytest.fixture
def model_rows(spark):
    rows = [("first_model", 1), ("first_model", None),
            ("second_model", 1),
            ("third_model", 1), ("third_model", 1), ("third_model", 1), ("third_model", 2),
            ("third_model", None), ("third_model", None)]
    return spark.createDataFrame(rows, "model string, id bigint")


def _checks(*specs):
    return [quality.DeclaredCheck(i, m, c, k, a) for i, (m, c, k, a) in enumerate(specs, start=1)]


def test_starter_model_checks(spark, model_rows):
    checks = _checks(("first_model", "id", "unique", None), ("first_model", "id", "not_null", None),
                     ("second_model", "id", "unique", None), ("second_model", "id", "not_null", None),
                     ("third_model", "id", "unique", None), ("third_model", "id", "not_null", None),
                     ("empty_model", "id", "unique", None))
    target = quality.CheckTarget(model_rows, group_column="model")
    got = {r.check_id: (r.failures, r.passed) for r in quality.run_declared_checks(checks, {}, default=target).collect()}
    assert got == {1: (0, True), 2: (1, False), 3: (0, True), 4: (0, True), 5: (1, False), 6: (2, False),
                   7: (0, True)}
    dupes = quality.check_unique(model_rows, "id", by=["model"]).collect()
    assert [(r.model, r.value, r.n_records) for r in dupes] == [("third_model", 1, 3)]
    assert quality.check_not_null(model_rows, "id").count() == 3


def test_second_model_and_optional_filter(spark, model_rows):
    first = model_rows_of(model_rows, "first_model")
    assert [r.id for r in filter_equals(first, "id", 1).collect()] == [1]
    assert [r.id for r in filter_not_null(first, "id").collect()] == [1]
    literal = union_all(spark.range(1).selectExpr("CAST(1 AS BIGINT) AS id"),
                        spark.range(1).selectExpr("CAST(NULL AS BIGINT) AS id"))
    assert sorted(r.id for r in literal.collect() if r.id is not None) == [1] and literal.count() == 2


def test_accepted_values_exact(spark):
    # Made-up answers with case and white-space variants.
    df = spark.createDataFrame([("Yes",), ("yes",), ("Yes ",), ("No",), (None,), ("NA",), ("yes",)], "treatment string")
    checks = _checks(("t", "treatment", "accepted_values", "Yes|No"))
    got = {(r.value, r.n_records) for r in quality.accepted_value_violations(checks, {"t": df}).collect()}
    assert got == {("yes", 2), ("Yes ", 1), ("NA", 1)}
    run = quality.run_declared_checks(checks, {"t": quality.CheckTarget(df)}).collect()
    assert (run[0].failures, run[0].passed) == (3, False)


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("Yes",)], "treatment string")
    checks = _checks(("t", "nope", "not_null", None))
    with pytest.raises(ValueError):
        quality.run_declared_checks(checks, {"t": quality.CheckTarget(df)})


def test_confirmed_spellings(spark):
    # Made-up decisions: a correction, a removal, a chain that must not be followed, an unknown column.
    decisions = [(1, "treatment", "yes", "No"), (2, "treatment", "yes", "Yes"), (3, "treatment", "NA", None),
                 (4, "Gender", "m", "Male"), (5, "Gender", "Male", "X"), (6, "other", "a", "b")]
    mappings = spark.createDataFrame(decisions, "mapping_id long, column_name string, variant string, canonical string")
    rows = spark.createDataFrame([("yes", "m"), ("NA", "yes"), (None, None), ("Yes ", "Male")], "treatment string, Gender string")
    assert [tuple(r) for r in apply_answer_mappings(rows, mappings).collect()] == [
        ("Yes", "Male"), (None, "yes"), (None, None), ("Yes ", "X")]
