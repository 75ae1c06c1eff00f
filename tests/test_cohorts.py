"""Controls for cases: rules on built rows, and the greatest number of pairs by augmenting paths."""

from decimal import Decimal

import pytest

from sample_catalog.operators.cohorts import described_subjects, matched_controls
from sample_catalog.sources.tables import read_records
from tests.support import table_dir


def most_pairs(cases, controls):
    """Size of a greatest matching, found by augmenting paths."""
    suits = {c: [h for h in controls if h[1] == c[1] and abs(h[2] - c[2]) <= 2] for c in cases}
    taken = {}

    def place(case, seen):
        for control in suits[case]:
            if control not in seen:
                seen.add(control)
                if control not in taken or place(taken[control], seen):
                    taken[control] = case
                    return True
        return False

    return sum(place(case, set()) for case in cases)


def check(records):
    """Every case once, controls suit and serve once, and no choice gives more pairs."""
    people = {r.subject_id: (r.subject_id, r.sex, r.age, r.diagnosis) for r in described_subjects(records).collect()}
    cases = [p[:3] for p in people.values() if p[3] == "acute myeloid leukemia"]
    controls = [p[:3] for p in people.values() if p[3] == "healthy"]
    rows = [tuple(r) for r in matched_controls(records).collect()]
    pairs = [(people[a], people[b]) for a, b in rows if b is not None]
    assert sorted(a for a, _ in rows) == sorted(c[0] for c in cases)
    assert len({b for _, b in pairs}) == len(pairs) == most_pairs(cases, controls)
    assert all(a[1] == b[1] and abs(a[2] - b[2]) <= 2 and b[3] == "healthy" for a, b in pairs)
    return dict(rows)


def test_built_subjects(spark):
    aml = "Acute myeloid leukemia"
    rows = [("C1", "F", aml, "40"), ("C1", " f", aml + " ", "40.0"), ("C2", "F", aml, "42"), ("C3", "M", aml, "42"),
            ("C4", "F", aml, "47.3"), ("C5", "F", aml, "-40"), ("C6", "F", aml, "41"), ("C6", "M", aml, "41"),
            ("NA", "F", aml, "40"), (None, "F", aml, "40"), ("H1", "F", "healthy", "41"), ("H2", "F", "Healthy", "38"),
            ("H3", "F", "healthy", "45.3"), ("H4", "M", "healthy", "44.1"), ("H4", "NA", "", None)]
    records = spark.createDataFrame(rows, "subject_id string, sex string, diagnosis string, age_at_diagnosis string")
    assert check(records) == {"C1": "H2", "C2": "H1", "C3": None, "C4": "H3"}
    assert {r.subject_id: r.age for r in described_subjects(records).collect()}["C4"] == Decimal("47.3")
    assert matched_controls(records.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_records(spark, scale):
    check(read_records(spark, f"{table_dir(scale)}/records.parquet"))
