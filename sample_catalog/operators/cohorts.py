"""Cases and controls for studies: as many pairs of like subjects as there can be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sample_catalog.functions.text import is_blank_key

YEARS = "decimal(38,18)"
SPANS = (f"array<struct<case_age: {YEARS}, control_age: {YEARS}, case_first: bigint, control_first: bigint, "
         "n: bigint>>")


def _plain(name: str) -> Column:
    """The text without outer white space and letter case; null if it is missing."""
    text = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.when(~text.isin("", "na"), text)


def described_subjects(records: DataFrame) -> DataFrame:
    """``subject_id, sex, diagnosis, age``: the subjects whose records hold exactly one value of each."""
    age = _plain("age_at_diagnosis")
    values = {"sex": _plain("sex"), "diagnosis": _plain("diagnosis"),
              "age": F.when(age.rlike(r"^[0-9]+(\.[0-9]+)?$"), age.try_cast(YEARS))}
    ends = [end(value).alias(f"{name}_{end.__name__}") for name, value in values.items() for end in (F.min, F.max)]
    subjects = records.filter(~is_blank_key(F.col("subject_id"))).groupBy("subject_id").agg(*ends)
    for name in values:
        subjects = subjects.filter(F.col(f"{name}_min") == F.col(f"{name}_max"))
    return subjects.select("subject_id", *[F.col(f"{name}_min").alias(name) for name in values])


def _later(age: Column, years: int) -> Column:
    """``age + years`` to compare, in two parts so that no digit is lost."""
    return F.struct((F.floor(age) + years).cast("decimal(38,0)").alias("whole"), (age % 1).alias("part"))


def matched_spans(cases: Column, controls: Column, years: int) -> Column:
    """Which cases of an age go with which controls of an age, from arrays of ``age, n`` in order of age.

    All cases accept an equally wide range of ages, so giving the youngest free case
    the youngest free control that suits it leaves no more cases alone than any other way.
    Every step uses up or passes over one age of the cases or of the controls.
    """
    def step(state: Column, _: Column) -> Column:
        case, control = F.get(cases, state["i"]), F.get(controls, state["j"])
        too_old = _later(control["age"], 0) > _later(case["age"], years)
        too_young = _later(control["age"], years) < _later(case["age"], 0)
        suits = ~too_old & ~too_young
        n = F.when(suits, F.least(case["n"] - state["case_first"], control["n"] - state["control_first"])).otherwise(0)
        used_cases, used_controls = state["case_first"] + n, state["control_first"] + n
        next_case, next_control = too_old | (used_cases == case["n"]), too_young | (used_controls == control["n"])
        span = F.struct(case["age"].alias("case_age"), control["age"].alias("control_age"), state["case_first"],
                        state["control_first"], n.alias("n"))
        after = F.struct(
            (state["i"] + next_case.cast("int")).alias("i"), (state["j"] + next_control.cast("int")).alias("j"),
            F.when(next_case, 0).otherwise(used_cases).alias("case_first"),
            F.when(next_control, 0).otherwise(used_controls).alias("control_first"),
            F.when(suits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))
        return F.when(case.isNotNull() & control.isNotNull(), after).otherwise(state)

    start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(0).cast("long").alias("case_first"),
                     F.lit(0).cast("long").alias("control_first"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(F.sequence(F.lit(1), F.size(cases) + F.size(controls)), start, step, lambda state: state["spans"])


def matched_controls(records: DataFrame, case: str = "acute myeloid leukemia", control: str = "healthy",
                     years: int = 2) -> DataFrame:
    """``subject_id, control_subject_id``: every case, with a control of its own or null.

    A control has the case's sex and an age at most ``years`` away.  No other choice gives
    more cases a control.  Only the numbers of subjects per sex and age are matched in one
    place; the subjects themselves are then numbered and joined.
    """
    subjects = described_subjects(records).filter(F.col("diagnosis").isin(case, control))
    place = F.row_number().over(Window.partitionBy("diagnosis", "sex", "age").orderBy("subject_id")) - 1
    subjects = subjects.withColumn("place", place)
    counts = subjects.groupBy("sex", "age", "diagnosis").agg(F.count(F.lit(1)).alias("n"))
    ages = [F.sort_array(F.collect_list(F.when(F.col("diagnosis") == d, F.struct("age", "n")))).alias(role)
            for d, role in ((case, "cases"), (control, "controls"))]
    found = (counts.groupBy("sex").agg(*ages)
             .select("sex", F.inline(matched_spans(F.col("cases"), F.col("controls"), years))))

    def members(diagnosis: str, role: str) -> DataFrame:
        """The subjects of each span, numbered within it."""
        number = F.col("place") - F.col(f"{role}_first")
        own = subjects.filter(F.col("diagnosis") == diagnosis).withColumn(f"{role}_age", F.col("age"))
        return (own.join(found, ["sex", f"{role}_age"]).filter((number >= 0) & (number < F.col("n")))
                .select("sex", "case_age", "control_age", number.alias("number"), F.col("subject_id").alias(role)))

    pairs = (members(case, "case").join(members(control, "control"), ["sex", "case_age", "control_age", "number"])
             .select(F.col("case").alias("subject_id"), F.col("control").alias("control_subject_id")))
    return subjects.filter(F.col("diagnosis") == case).select("subject_id").join(pairs, "subject_id", "left")
