"""Defined values that misspelt ones were probably meant to be.

Two values at most two typing errors apart have a text in common that each gives by losing at most two
characters.  Both sides list these shorter texts, and an equality join on them finds every candidate pair
without comparing all values with each other (the deletion neighbourhood of Bocek et al., "Fast similarity
search in large dictionaries", 2007).  The exact distance then decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.operators.vocabulary import categorical_names, fold, melt

ERRORS = 2


def _rest(text: Column, start: Column) -> Column:
    return F.substring(text, start, F.length(text))


def deletions(text: Column) -> Column:
    """The text without each one of its characters."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), _rest(text, i + 1))
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without)).otherwise(
        F.array().cast("array<string>"))


def swaps(text: Column) -> Column:
    """The text with each two neighbouring characters exchanged."""
    swapped = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.lit(1)),
                                 F.substring(text, i, F.lit(1)), _rest(text, i + 2))
    return F.when(F.length(text) > 1, F.transform(F.sequence(F.lit(1), F.length(text) - 1), swapped)).otherwise(
        F.array().cast("array<string>"))


def neighbourhood(text: Column) -> Column:
    """The text and what is left of it after losing one or two characters."""
    return F.array_distinct(F.concat(F.array(text), deletions(text), F.flatten(F.transform(deletions(text), deletions))))


def typing_errors(a: Column, b: Column) -> Column:
    """Least number of inserted, deleted, replaced or swapped neighbouring characters between two texts, null above two.

    A swap can come before or after another error, so either text may have it.
    """
    edits = F.levenshtein(a, b)
    two = ((edits == 2) | F.exists(swaps(a), lambda s: F.levenshtein(s, b) <= 1)
           | F.exists(swaps(b), lambda s: F.levenshtein(a, s) <= 1) | F.arrays_overlap(swaps(a), swaps(b)))
    return F.when(edits == 0, 0).when((edits == 1) | F.array_contains(swaps(a), b), 1).when(two, 2)


def typo_suggestions(tables: Sequence[DataFrame], definitions: DataFrame) -> DataFrame:
    """The nearest defined values of every used categorical value that is one or two typing errors away from one.

    Used values come from the text columns of ``tables`` that a categorical annotation names; null, ``""`` and ``"NA"``
    are none.  Values are compared without outer white space and case.  Columns: ``Annotation, Value,
    defined_value, distance, n_rows`` (rows of all tables that hold the value); equally near values give a row each.
    """
    names = categorical_names(definitions)
    melted = [melt(table, [c for c, kind in table.dtypes if c in names and kind == "string"]) for table in tables]
    used = (reduce(DataFrame.unionByName, melted).filter(F.col("Value").isNotNull() & (F.col("Value") != "NA"))
            .groupBy("Annotation", "Value").agg(F.count("*").alias("n_rows")).withColumn("used", fold(F.col("Value"))))
    defined = (definitions.filter((F.col("Type") == "categorical") & F.col("Value").isNotNull())
               .select("Annotation", F.col("Value").alias("defined_value"), fold(F.col("Value")).alias("meant")).distinct())
    # longer texts than any defined one with two characters more can't match, however long notes get
    longest = defined.groupBy("Annotation").agg((F.max(F.length("meant")) + ERRORS).alias("longest"))
    correct = defined.select("Annotation", F.col("meant").alias("used"))
    wrong = (used.select("Annotation", "used").distinct().join(correct, ["Annotation", "used"], "left_anti")
             .join(longest, "Annotation").filter(F.length("used") <= F.col("longest")))
    shorter = lambda rows, text: rows.select("Annotation", text, F.explode(neighbourhood(F.col(text))).alias("shorter"))
    pairs = (shorter(wrong, "used").join(shorter(defined.select("Annotation", "meant").distinct(), "meant"), ["Annotation", "shorter"])
             .select("Annotation", "used", "meant").distinct()
             .withColumn("distance", typing_errors(F.col("used"), F.col("meant"))).filter("distance IS NOT NULL"))
    nearest = pairs.groupBy("Annotation", "used").agg(F.min("distance").alias("distance"))
    return (pairs.join(nearest, ["Annotation", "used", "distance"]).join(defined, ["Annotation", "meant"])
            .join(used, ["Annotation", "used"]).select("Annotation", "Value", "defined_value", "distance", "n_rows"))
