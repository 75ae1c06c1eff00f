"""Record linkage of enrollment forms, measured on copies that the test makes up."""

import random

from sample_catalog.operators.people import FIELDS, link_subjects
from tests.support import table_dir

SCHEMA = "subject_id string, given_name string, family_name string, birth_date string, sex string, postal_code string"


def forms_and_copies(spark):
    """Real forms, copies with one letter of a name changed, and relatives with another form's name, birth date and sex."""
    chosen = random.Random(7)
    table = spark.read.parquet(f"{table_dir('sf0.01')}/enrollments.parquet").orderBy("enrollment_id")
    forms = [tuple(r) for r in table.select("subject_id", *FIELDS).collect()]
    known = [f for f in forms if f[0] not in (None, "", "NA")]
    copies, relatives = {}, {}
    for i, form in enumerate(chosen.sample(known, len(known) // 20)):
        names = [k for k in (1, 2) if form[k] not in (None, "", "NA")]
        if names:
            k, copy = chosen.choice(names), list(form)
            at = chosen.randrange(len(copy[k]))
            copy[k] = copy[k][:at] + ("q" if copy[k][at] != "q" else "x") + copy[k][at + 1:]
            copies[f"T{i:06d}"] = form[0], copy[1:]
    for i, form in enumerate(chosen.sample(known, len(known) // 20)):
        other = chosen.choice(known)
        relatives[f"U{i:06d}"] = form[0], [other[1], form[2], other[3], other[4], form[5]]
    return forms, copies, relatives


def share_found(spark, forms, planted):
    rows = forms + [(new, *form) for new, (_, form) in planted.items()]
    person = {r.subject_id: r.person_id for r in link_subjects(spark.createDataFrame(rows, SCHEMA)).matches.collect()}
    return sum(new in person and person[new] == person.get(old) for new, (old, _) in planted.items()) / len(planted)


def test_copies_with_a_typing_slip_are_found_and_relatives_are_not(spark):
    forms, copies, relatives = forms_and_copies(spark)
    assert share_found(spark, forms, copies) >= 0.95
    assert share_found(spark, forms, relatives) <= 0.05


def test_equal_forms_missing_values_and_chains(spark):
    chosen = random.Random(1)
    letters = lambda n: "".join(chosen.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    people = [(letters(6), letters(9), f"19{chosen.randrange(20, 99)}-0{chosen.randrange(1, 9)}-1{chosen.randrange(9)}",
               chosen.choice(["male", "female"]), letters(5)) for _ in range(400)]
    forms = [(f"S{i:04d}", *p) for i, p in enumerate(people)]
    ada = ("Ada", "Lindmark", "1950-03-07", "female", "K10")
    # one person under four ids: the date written otherwise, a letter changed, the postal code missing
    forms += [("S9000", *ada), ("S9001", " ADA", "lindmark ", "03/07/1950", "Female", "K10"),
              ("S9002", "Ada", "Lindmarg", "1950-03-07", "female", "K10"), ("S9003", "Ada", "Lindmarg", "1950-03-07", "NA", None),
              ("", *ada), (None, *ada), ("S9004", None, None, None, "female", None), ("S9005", None, None, None, "female", None)]
    forms += [(f"R{i:04d}", *forms[7][1:]) for i in range(300)]  # one form under very many ids
    found = link_subjects(spark.createDataFrame(forms, SCHEMA))
    person = {r.subject_id: r.person_id for r in found.matches.collect()}
    assert person == {f"S900{i}": "S9000" for i in range(4)} | {s: "R0000" for s in ["S0007", *(f"R{i:04d}" for i in range(300))]}
    assert all(0.5 <= r.score <= 1 for r in found.matches.collect())
    weights = {(r.field_name, r.outcome): r.weight for r in found.weights.collect()}
    assert len(weights) == 15 and all(weights[name, "equal"] > 0 > weights[name, "differs"] for name in FIELDS)
    assert link_subjects(spark.createDataFrame([], SCHEMA)).matches.collect() == []
