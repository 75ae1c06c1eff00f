"""People who were enrolled more than once under different subject ids.

Probabilistic record linkage after Fellegi and Sunter: each field of two forms agrees, nearly agrees or
differs, and each outcome speaks for or against one person by how much likelier it is among matches than
among any two forms.  The latter rates are counted; the former are learned by expectation-maximisation, so no
known matches are needed.  Relatives share a family name and postal code far more often than
chance has it, so the rate of both together is counted as one.

Equal forms are merged first and linked to one of them.  Different ones are compared only if they agree on two
fields; where many forms share these, on three.  So no step compares all forms that have a value in common.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.functions.text import is_blank_key
from sample_catalog.operators.linkage import component_labels
from sample_catalog.operators.typos import swaps
from sample_catalog.operators.vocabulary import fold
from sample_catalog.session import work_dir

FIELDS = ("given_name", "family_name", "birth_date", "sex", "postal_code")
BLOCKING = ("given_name", "family_name", "birth_date", "postal_code")
LARGEST_BLOCK = 100  # forms; any more with the same two fields are compared by three
MISSING, DIFFERS, NEAR, EQUAL = -1, 0, 1, 2
# Where learning starts: most fields of one person's forms are equal.
FIRST_GUESS = (0.02, 0.05, 0.93)
ROUNDS = 100


@dataclass(frozen=True)
class Linkage:
    """Matched subjects, and what each outcome of a field's comparison counts."""

    matches: DataFrame
    weights: DataFrame


def clean_forms(enrollments: DataFrame, subject: str = "subject_id") -> DataFrame:
    """Forms with a subject id, their fields without case, outer white space and date spelling; missing ones null."""
    text = {name: F.when(~is_blank_key(F.col(name)), F.nullif(fold(F.col(name)), F.lit(""))) for name in FIELDS}
    date = text["birth_date"]
    text["birth_date"] = F.regexp_replace(date, r"^(\d\d)/(\d\d)/(\d{4})$", "$3-$1-$2")
    return (enrollments.filter(~is_blank_key(F.col(subject)))
            .select(F.col(subject).alias("subject"), *[value.alias(name) for name, value in text.items()]))


def _outcomes(a: str, b: str) -> list[Column]:
    """Outcome of every field between the forms ``a`` and ``b``; exchanged names are nearly equal."""
    exchanged = ((F.col(f"{a}.given_name") == F.col(f"{b}.family_name"))
                 & (F.col(f"{a}.family_name") == F.col(f"{b}.given_name")))
    found = []
    for name in FIELDS:
        x, y = F.col(f"{a}.{name}"), F.col(f"{b}.{name}")
        near = (F.levenshtein(x, y) == 1) | F.array_contains(swaps(x), y)
        if name.endswith("_name"):
            near |= F.coalesce(exchanged, F.lit(False))
        found.append(F.when(x.isNull() | y.isNull(), MISSING).when(x == y, EQUAL).when(near, NEAR).otherwise(DIFFERS).alias(name))
    return found


def _candidates(people: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different forms that agree on two fields, or on three where those two are common."""
    keys = [(i, names) for i, names in enumerate(c for n in (2, 3) for c in combinations(BLOCKING, n))]
    key = F.explode(F.array_compact(F.array(*[
        F.when(~F.exists(F.array(*names), lambda v: v.isNull()), F.xxhash64(F.lit(i), *names)) for i, names in keys])))
    blocks = people.select("id", key.alias("block"))
    small = blocks.groupBy("block").count().filter(F.col("count").between(2, LARGEST_BLOCK)).select("block")
    blocks = blocks.join(small, "block")
    ids = (blocks.withColumnRenamed("id", "x").join(blocks.withColumnRenamed("id", "y"), "block")
           .filter("x < y").select("x", "y").distinct())
    side = lambda name: people.select(F.struct("subject", *FIELDS).alias(name), F.col("id").alias("x" if name == "a" else "y"))
    return ids.join(side("a"), "x").join(side("b"), "y").select("a", "b")


def _chance(forms: DataFrame, n: int) -> tuple[np.ndarray, float]:
    """How often each field differs, nearly agrees and agrees between any two forms, and family name with postal code."""
    mixed = forms.select(F.struct("subject", *FIELDS).alias("a"), F.pmod(F.xxhash64("subject", *FIELDS), F.lit(n // 8 + 1)).alias("deal"))
    pairs = mixed.join(mixed.withColumnRenamed("a", "b"), "deal").filter("a.subject < b.subject").select(*_outcomes("a", "b"))
    tally = pairs.agg(*[F.count_if(F.col(name) == outcome).alias(f"{name}{outcome}")
                        for name in FIELDS for outcome in (DIFFERS, NEAR)]).first()
    groups = [(name,) for name in FIELDS] + [("family_name", "postal_code")]
    value = F.explode(F.array(*[F.struct(F.lit(i).alias("group"), F.when(~F.exists(F.array(*names), lambda v: v.isNull()),
                                         F.xxhash64(*names)).alias("value")) for i, names in enumerate(groups)]))
    counts = forms.select(value.alias("v")).filter("v.value IS NOT NULL").groupBy("v").count()
    same = {r["group"]: (r["squares"] - r["total"]) / max(1, r["total"] * (r["total"] - 1)) for r in counts.groupBy("v.group").agg(
        F.sum("count").cast("double").alias("total"), F.sum(F.col("count") * F.col("count")).cast("double").alias("squares")).collect()}
    rates = np.zeros((len(FIELDS), 3))
    for i, name in enumerate(FIELDS):
        different = np.array([tally[f"{name}{DIFFERS}"] + 0.5, tally[f"{name}{NEAR}"] + 0.5])
        rates[i, EQUAL] = max(same.get(i, 0), 1 / n ** 2)
        rates[i, :EQUAL] = different / different.sum() * (1 - rates[i, EQUAL])
    return rates, same.get(len(FIELDS), 0)


def _product(rates: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    chosen = np.take_along_axis(rates[None], np.maximum(patterns, 0)[:, :, None], 2)[:, :, 0]
    return np.where(patterns == MISSING, 1.0, chosen).prod(axis=1)


def learn(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, household: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Rates of every outcome among matches, and the probability of a match for each pattern of outcomes."""
    pairs, matches = max(1.0, n * (n - 1) / 2), np.array([FIRST_GUESS] * len(FIELDS))
    family, postal = FIELDS.index("family_name"), FIELDS.index("postal_code")
    by_chance = _product(chance, patterns)
    alone = chance[family, EQUAL] * chance[postal, EQUAL]
    home = (patterns[:, family] == EQUAL) & (patterns[:, postal] == EQUAL)
    by_chance[home] *= max(1.0, household / alone)
    share = 0.01 * n / pairs
    for _ in range(ROUNDS):
        likely = share * _product(matches, patterns)
        match = likely / (likely + (1 - share) * by_chance)
        weight = counts * match
        share = min(0.5, max(weight.sum(), 1e-3) / pairs)
        seen = np.stack([[weight[patterns[:, i] == outcome].sum() for outcome in (DIFFERS, NEAR, EQUAL)] for i in range(len(FIELDS))])
        matches = (seen + FIRST_GUESS) / (seen + FIRST_GUESS).sum(axis=1, keepdims=True)
    return matches, match


def link_subjects(enrollments: DataFrame, subject: str = "subject_id", least: float = 0.5) -> Linkage:
    """Find subject ids whose enrollment forms describe one person.

    ``matches`` has a row per subject id that matches another: the id, ``person_id`` (the least id of all linked
    to it, directly or through others) and ``score``, the probability of its surest match.  ``weights`` has
    ``field_name, outcome, among_matches, by_chance`` and ``weight``, the binary logarithm of their ratio.
    """
    spark = enrollments.sparkSession
    work_dir(spark)
    forms = clean_forms(enrollments, subject).distinct().checkpoint()
    n = forms.count()
    people = (forms.groupBy(*FIELDS).agg(F.min("subject").alias("subject"))
              .withColumn("id", F.monotonically_increasing_id()).checkpoint())
    same = forms.alias("a").join(people.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FIELDS])
    pairs = (same.filter("a.subject != b.subject").select(F.struct("a.subject", *[f"a.{c}" for c in FIELDS]).alias("a"),
                                                          F.struct("b.subject", *[f"b.{c}" for c in FIELDS]).alias("b"))
             .unionByName(_candidates(people).filter("a.subject != b.subject")))
    compared = pairs.select(F.col("a.subject").alias("src"), F.col("b.subject").alias("dst"), *_outcomes("a", "b")).checkpoint()
    tally = compared.groupBy(*FIELDS).count().collect()  # at most four outcomes for each of five fields
    patterns = np.array([row[:len(FIELDS)] for row in tally], int).reshape(-1, len(FIELDS))
    chance, household = _chance(people, max(n, 2))  # equal forms say nothing about chance
    rates, match = learn(patterns, np.array([row["count"] for row in tally], float), chance, household, max(n, 2))
    scored = spark.createDataFrame([(*map(int, p), float(s)) for p, s in zip(patterns, match) if s >= least],
                                   ", ".join(f"{name} int" for name in FIELDS) + ", score double")
    links = compared.join(scored, list(FIELDS)).select("src", "dst", "score").checkpoint()
    ends = links.select(F.explode(F.array("src", "dst")).alias("node"), "score").groupBy("node").agg(F.max("score").alias("score"))
    matches = component_labels(links.select("src", "dst")).join(ends, "node").select(
        F.col("node").alias(subject), F.col("component").alias("person_id"), "score")
    names = {DIFFERS: "differs", NEAR: "nearly equal", EQUAL: "equal"}
    weights = spark.createDataFrame(
        [(name, names[o], float(rates[i, o]), float(chance[i, o]), float(np.log2(rates[i, o] / chance[i, o])))
         for i, name in enumerate(FIELDS) for o in names],
        "field_name string, outcome string, among_matches double, by_chance double, weight double")
    return Linkage(matches, weights)
