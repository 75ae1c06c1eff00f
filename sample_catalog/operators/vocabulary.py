"""Vocabulary audits: used values against the controlled vocabulary.

The vocabulary (``definitions``) has one row per annotation and value.  Its
categorical annotation names are metadata and are collected to choose the
record columns to melt; everything else stays in Spark.  Melting is an
``unpivot`` followed by a ``distinct`` or a count, so partial aggregation
collapses repeated values before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import blank_to_null, col

ATTRIBUTES = ("Annotation", "AnnotationDescription", "Type", "Category")
VALUE_COLUMNS = ("Value", "ValueDescription", "bioScale", "centralDogma", "genomeScale", "DiseaseSpecific")
DEFINITION_COLUMNS = ATTRIBUTES + VALUE_COLUMNS


def merge_definitions(annotations: DataFrame, values: DataFrame) -> DataFrame:
    """Natural full outer join of the vocabulary halves on ``Annotation`` (null matches null).

    An annotation with ``a`` rows on one side and ``v`` on the other gives
    ``a*v`` rows; repeated rows are kept.  Sorted by Category, Annotation,
    Value, ascending with nulls last.
    """
    a = annotations.select([F.col(c).alias(f"a_{c}") for c in annotations.columns])
    v = values.select([F.col(c).alias(f"v_{c}") for c in values.columns])
    joined = a.join(v, a["a_Annotation"].eqNullSafe(v["v_Annotation"]), "full_outer")
    out = []
    for c in DEFINITION_COLUMNS:
        if c == "Annotation":
            out.append(F.coalesce("a_Annotation", "v_Annotation").alias("Annotation"))
        elif f"a_{c}" in a.columns:
            out.append(F.col(f"a_{c}").alias(c))
        elif f"v_{c}" in v.columns:
            out.append(F.col(f"v_{c}").alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return joined.select(out).orderBy(F.asc_nulls_last("Category"), F.asc_nulls_last("Annotation"),
                                      F.asc_nulls_last("Value"))


def audit_columns(records: DataFrame, config: CatalogConfig = DEFAULT, memberships: bool = False) -> list[str]:
    """Record columns covered by the vocabulary audit.

    Status columns never count; membership columns only when ``memberships``.
    """
    out = []
    for c in records.columns:
        if c.endswith(config.status_suffix):
            continue
        if not memberships and c.startswith(config.membership_prefix):
            continue
        out.append(c)
    return out


def categorical_names(definitions: DataFrame) -> list[str]:
    """Annotation names of categorical vocabulary rows (a small metadata set)."""
    rows = (definitions.filter(F.col("Type") == "categorical").filter(F.col("Annotation").isNotNull())
            .select("Annotation").distinct().collect())
    return sorted(r["Annotation"] for r in rows)


def melt(df: DataFrame, columns: Sequence[str], name: str = "Annotation", value: str = "Value") -> DataFrame:
    """Long form (name, value) of the given columns, ``""`` made null, text exact."""
    if not columns:
        schema = T.StructType([T.StructField(name, T.StringType()), T.StructField(value, T.StringType())])
        return df.sparkSession.createDataFrame([], schema)
    cast = df.select([blank_to_null(col(c).cast("string")).alias(c) for c in columns])
    return cast.unpivot([], list(columns), name, value)


def used_values(records: DataFrame, columns: Sequence[str] | None = None,
                config: CatalogConfig = DEFAULT) -> DataFrame:
    """Distinct (Value, Annotation) pairs in use, one null-Value row per column with a null."""
    cols = list(columns) if columns is not None else audit_columns(records, config)
    return melt(records, cols).distinct().select("Value", "Annotation")


def _attribute_rows(definitions: DataFrame) -> DataFrame:
    return definitions.select(*ATTRIBUTES).distinct()


def undefined_values(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Categorical values in use that have no definition row, with their annotation's attributes.

    Columns: Value, Annotation, AnnotationDescription, Type, Category,
    ValueDescription (always ``""``).
    """
    present = set(audit_columns(records, config))
    cats = [c for c in categorical_names(definitions) if c in present]
    used = melt(records, cats).filter(F.col("Value").isNotNull()).distinct()
    defined = (definitions.filter(F.col("Type") == "categorical")
               .select("Annotation", "Value").filter(F.col("Value").isNotNull()).distinct())
    missing = used.join(defined, ["Annotation", "Value"], "left_anti")
    attrs = _attribute_rows(definitions)
    return (missing.join(attrs, "Annotation", "inner")
            .select("Value", "Annotation", "AnnotationDescription", "Type", "Category",
                    F.lit("").alias("ValueDescription"))
            .distinct())


def undefined_fields(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT,
                     only_populated: bool = False) -> DataFrame:
    """Non-categorical record columns with no described definition.

    A column qualifies when no definition row names it or some row naming it
    has a null description.  One row per distinct attribute row of the column,
    or one row of nulls; Value and ValueDescription are ``""``.  By default the
    schema alone decides, so all-null columns count; ``only_populated`` keeps
    only columns with a non-blank value (one aggregate job).
    """
    spark: SparkSession = records.sparkSession
    cols = audit_columns(records, config)
    if only_populated:
        from sample_catalog.operators.columns import profile_columns

        prof = profile_columns(records.select([col(c) for c in cols]), ("",))
        cols = [c for c in cols if prof["nn"][c] > prof["m"][c][""]]
    names = spark.createDataFrame([(c,) for c in cols], "Annotation string")
    cats = definitions.filter(F.col("Type") == "categorical").select("Annotation").distinct()
    others = names.join(cats, "Annotation", "left_anti")
    flags = (definitions.groupBy("Annotation")
             .agg(F.count_if(F.col("AnnotationDescription").isNull()).alias("__undescribed")))
    candidates = (others.join(flags, "Annotation", "left")
                  .filter(F.col("__undescribed").isNull() | (F.col("__undescribed") > 0))
                  .select("Annotation"))
    attrs = _attribute_rows(definitions)
    return (candidates.join(attrs, "Annotation", "left")
            .select("Annotation", "AnnotationDescription", "Type", "Category",
                    F.lit("").alias("Value"), F.lit("").alias("ValueDescription"))
            .distinct())


def undefined_annotations(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Fill-in template: undefined categorical values, then undescribed other fields."""
    cols = ["Value", "Annotation", "AnnotationDescription", "Type", "Category", "ValueDescription"]
    part1 = undefined_values(records, definitions, config).select(cols)
    part2 = undefined_fields(records, definitions, config).select(cols)
    return part1.unionByName(part2).distinct()


def unused_annotations(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Vocabulary rows whose annotation names no record column (status columns excluded).

    Rows with a null or exempt (bioinformatics) Category are never reported;
    rows are returned as stored, repeats included.
    """
    spark = records.sparkSession
    names = spark.createDataFrame([(c,) for c in audit_columns(records, config, memberships=True)],
                                  "__name string")
    kept = definitions.filter(F.col("Category").isNotNull() & (F.col("Category") != config.exempt_category))
    return kept.join(names, kept["Annotation"] == names["__name"], "left_anti").select(*definitions.columns)


def fold(c):
    """Trim white space at both ends and fold case fully: ``ß`` and ``ẞ`` equal ``SS``, dotless ``ı`` only itself."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+\z", "")
    upper = F.upper(F.replace(trimmed, F.lit("ı"), F.lit("\ue000")))
    return F.replace(F.lower(F.replace(upper, F.lit("ẞ"), F.lit("SS"))), F.lit("\ue000"), F.lit("ı"))


def case_variant_values(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Undefined used values that match a defined value after trimming and case folding."""
    present = set(records.columns)
    cats = [c for c in categorical_names(definitions) if c in present]
    counts = (melt(records, cats).filter(F.col("Value").isNotNull())
              .groupBy("Annotation", "Value").agg(F.count(F.lit(1)).alias("n_records")))
    defined = (definitions.filter(F.col("Type") == "categorical").filter(F.col("Value").isNotNull())
               .select("Annotation", "Value").distinct())
    undefined = counts.join(defined, ["Annotation", "Value"], "left_anti")
    targets = defined.select("Annotation", F.col("Value").alias("defined_value"),
                             fold(F.col("Value")).alias("__folded"))
    return (undefined.withColumn("__folded", fold(F.col("Value")))
            .join(targets, ["Annotation", "__folded"], "inner")
            .select("Annotation", "Value", "defined_value", "n_records"))


def value_frequencies(records: DataFrame, definitions: DataFrame) -> DataFrame:
    """How often each value (null included) of each categorical field occurs, with its share.

    The melted counts per (column, value) also give the record count: their
    sum per column.  Those totals (one row per column, a bound set by the
    schema) are broadcast back to the counts.
    """
    present = set(records.columns)
    cats = [c for c in categorical_names(definitions) if c in present]
    counts = melt(records, cats).groupBy("Annotation", "Value").agg(F.count(F.lit(1)).alias("n_records"))
    totals = counts.groupBy("Annotation").agg(F.sum("n_records").alias("__total"))
    return (counts.join(F.broadcast(totals), "Annotation")
            .select("Annotation", "Value", "n_records", (F.col("n_records") / F.col("__total")).alias("share")))


def top_values(records: DataFrame, definitions: DataFrame, k: int = 5, buckets: int = 64) -> DataFrame:
    """The ``k`` most frequent non-null values of each categorical field, with counts.

    Counts come from a partially aggregated ``groupBy``.  The ranking is a
    two-stage top-k: each column's values are spread over ``buckets`` hash
    buckets, the top ``k`` of every bucket survive, and the final ranking per
    column sees at most ``k * buckets`` rows, so no column's whole domain is
    sorted in one task.  Ties at the k-th place are broken by value text.
    """
    from pyspark.sql.window import Window

    present = set(records.columns)
    cats = [c for c in categorical_names(definitions) if c in present]
    counts = (melt(records, cats).filter(F.col("Value").isNotNull())
              .groupBy("Annotation", "Value").agg(F.count(F.lit(1)).alias("est_count")))
    order = (F.desc("est_count"), F.asc("Value"))
    local = Window.partitionBy("Annotation", F.pmod(F.xxhash64("Value"), F.lit(buckets))).orderBy(*order)
    final = Window.partitionBy("Annotation").orderBy(*order)
    return (counts.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= k)
            .withColumn("__r", F.row_number().over(final)).filter(F.col("__r") <= k).drop("__r"))


def _described(df: DataFrame, keys: Sequence[str], attrs: Sequence[str], description: str) -> DataFrame:
    """Per key: the sorted distinct attribute tuples and the sorted distinct descriptions."""
    rows = df.select(*keys, *attrs).distinct()
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*attrs))).alias("__attrs"),
        F.sort_array(F.collect_set(description)).alias("__desc"))


def release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two vocabulary releases (both in the merged ten-column form).

    Annotation level: keyed by Annotation, comparing the distinct
    (AnnotationDescription, Type, Category) tuples.  Value level: keyed by
    (Annotation, Value) for non-null values, comparing the distinct
    (ValueDescription, bioScale, centralDogma, genomeScale, DiseaseSpecific)
    tuples.  One row per key that was added, removed or changed:
    ``level, Annotation, Value, change, old_descriptions, new_descriptions``.
    Rows with a null Annotation are not compared.
    """
    levels = [("annotation", ["Annotation"], ["AnnotationDescription", "Type", "Category"],
               "AnnotationDescription"),
              ("value", ["Annotation", "Value"], ["ValueDescription", "bioScale", "centralDogma", "genomeScale",
                                                   "DiseaseSpecific"], "ValueDescription")]
    parts = []
    for level, keys, attrs, desc in levels:
        o = old.filter(F.col("Annotation").isNotNull())
        n = new.filter(F.col("Annotation").isNotNull())
        if "Value" in keys:
            o, n = o.filter(F.col("Value").isNotNull()), n.filter(F.col("Value").isNotNull())
        a = _described(o, keys, attrs, desc).select(*keys, F.col("__attrs").alias("__oa"),
                                                    F.col("__desc").alias("old_descriptions"))
        b = _described(n, keys, attrs, desc).select(*keys, F.col("__attrs").alias("__na"),
                                                    F.col("__desc").alias("new_descriptions"))
        j = a.join(b, keys, "full_outer")
        change = (F.when(F.col("__oa").isNull(), F.lit("added"))
                  .when(F.col("__na").isNull(), F.lit("removed"))
                  .when(F.col("__oa") != F.col("__na"), F.lit("changed")))
        value = F.col("Value") if "Value" in keys else F.lit(None).cast("string")
        parts.append(j.select(F.lit(level).alias("level"), "Annotation", value.alias("Value"),
                              change.alias("change"), "old_descriptions", "new_descriptions")
                     .filter(F.col("change").isNotNull()))
    return parts[0].unionByName(parts[1])


def standard_values(records: DataFrame, definitions: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Records with spelling variants of categorical values replaced by the defined value.

    A value that is not defined itself takes the one defined value that equals it
    after trimming and case folding; with none or several such values it stays, as do
    null and ``""``.  The vocabulary is small metadata and becomes a constant map.
    """
    rows = (definitions.filter((F.col("Type") == "categorical") & F.col("Value").isNotNull())
            .select("Annotation", "Value", fold(F.col("Value")).alias("folded")).distinct().collect())
    defined: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        defined.setdefault(r["Annotation"], {}).setdefault(r["folded"], []).append(r["Value"])
    out = []
    for name in records.columns:
        value = col(name)
        folded = defined.get(name, {})
        single = [F.lit(text) for f, values in sorted(folded.items()) if len(values) == 1 for text in (f, values[0])]
        if single:
            exact = [v for values in folded.values() for v in values]
            variant = F.coalesce(F.create_map(*single)[fold(value)], value)
            value = F.when(value.isin("", *exact), value).otherwise(variant)
        out.append(value.alias(name))
    return records.select(*out)
