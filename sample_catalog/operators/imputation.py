"""Suggest values for empty categorical fields from the other fields of a record.

Records repeat the attributes of their subject, biospecimen and assay
material, so a record's ids and its other categorical values predict a
missing categorical value well.  The model counts, over all records, how
often target value ``v`` of field ``c`` occurs with predictor value ``u`` of
field ``p``; the confidence of ``v`` given ``(p, u)`` is its share among the
filled ``c`` values of records holding ``u``.  Each empty cell takes the
suggestion of its most confident predictor.

Counting happens per record and no pairs of records are formed.  Categorical
fields have few values, so their counts shrink before they are shuffled.  Ids
have many; theirs are counted only for fields that a record of the id lacks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import col, is_blank_key
from sample_catalog.session import fresh_path

# Id columns used as predictors besides the categorical fields themselves.
ID_PREDICTORS = ("subject_id", "biospecimen_id", "ext_biospecimen_id", "assay_material_id")


def impute_categorical(records: DataFrame, targets: Sequence[str], predictors: Sequence[str] = ID_PREDICTORS,
                       cross_fields: bool = True, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Suggestions for empty (null, ``""`` or ``"NA"``) target fields: ``key, Annotation, suggested_value, confidence, support, basis``.

    ``targets`` are the categorical fields to fill and ``predictors`` the
    fields used as evidence besides the targets themselves; with
    ``cross_fields`` (the default) the targets also predict each other, which
    covers records whose entities have no other filled record, at the cost of
    a number of pairs per record that grows with the square of the fields.
    ``support`` is the number of records with the predictor value and a filled
    target.  Every empty field with any evidence gets its best suggestion;
    callers choose by ``confidence`` and ``support``.
    """
    present = set(records.columns)
    targets = [c for c in dict.fromkeys(targets) if c in present and c != config.key]
    preds = [c for c in dict.fromkeys(list(predictors) + (targets if cross_fields else []))
             if c in present and c != config.key]
    if not targets or not preds:
        return records.sparkSession.createDataFrame(
            [], f"{config.key} string, Annotation string, suggested_value string, confidence double, "
                "support long, basis string")
    filled = lambda name: F.when(~is_blank_key(col(name)), col(name))
    evidence = lambda names: F.filter(
        F.array(*[F.struct(F.lit(p).alias("p"), filled(p).alias("u")) for p in names]), lambda x: x["u"].isNotNull())
    cells = F.array(*[F.struct(F.lit(c).alias("c"), filled(c).alias("v")) for c in targets])

    def pairs(names: Sequence[str], keep) -> DataFrame:
        """One row per evidence from the fields ``names`` and kept cell of a record."""
        wide = records.select(col(config.key).alias("__rec"), evidence(names).alias("__ev"), cells.alias("__cells"))
        return (wide.select("__rec", "__ev", F.explode(F.filter("__cells", keep)).alias("__t"))
                .select("__rec", F.col("__t.c").alias("__c"), F.col("__t.v").alias("__v"), F.explode("__ev").alias("__e"))
                .select("__rec", "__c", "__v", F.col("__e.p").alias("__p"), F.col("__e.u").alias("__u"))
                .filter(F.col("__p") != F.col("__c")))

    empty, known = (lambda x: x["v"].isNull()), (lambda x: x["v"].isNotNull())
    found = []
    if ids := [p for p in preds if p not in targets]:
        # an id has few records, so most of its fields are either filled or empty in all of them;
        # values are counted only for the fields that one of its records lacks
        cells_to_fill = pairs(ids, empty).drop("__v")
        lacking = cells_to_fill.groupBy("__p", "__u").agg(F.collect_set("__c").alias("__lacking"))
        values = (records.select(F.explode(evidence(ids)).alias("__e"), F.filter(cells, known).alias("__cells"))
                  .select(F.col("__e.p").alias("__p"), F.col("__e.u").alias("__u"), "__cells")
                  .join(lacking.hint("merge"), ["__p", "__u"])
                  .select("__p", "__u", F.explode(F.filter("__cells", lambda x: F.array_contains("__lacking", x["c"])))
                          .alias("__t"))
                  .select("__p", "__u", F.col("__t.c").alias("__c"), F.col("__t.v").alias("__v")))
        found.append(cells_to_fill.join(_model(values).hint("merge"), ["__p", "__u", "__c"]))
    if fields := [p for p in preds if p in targets]:
        # written out, so that its real size decides whether it is sent to the records
        path = fresh_path(records.sparkSession, "imputation-model")
        _model(pairs(fields, known)).write.parquet(path)
        # a left join never sends the cells, of which there are far more than the records' size suggests
        found.append(pairs(fields, empty).drop("__v")
                     .join(records.sparkSession.read.parquet(path), ["__p", "__u", "__c"], "left"))
    candidates = reduce(DataFrame.unionByName, found)
    suggestion = F.when(F.col("support").isNotNull(), F.struct("confidence", "support", "suggested_value", "__p"))
    best = candidates.groupBy("__rec", "__c").agg(F.max(suggestion).alias("__w")).filter(F.col("__w").isNotNull())
    return best.select(F.col("__rec").alias(config.key), F.col("__c").alias("Annotation"),
                       F.col("__w.suggested_value").alias("suggested_value"),
                       F.col("__w.confidence").alias("confidence"), F.col("__w.support").alias("support"),
                       F.col("__w.__p").alias("basis"))


def _model(values: DataFrame) -> DataFrame:
    """The most frequent target value per predictor value and target, from one row per record that holds both."""
    totals = Window.partitionBy("__p", "__u", "__c")
    ranked = (values.groupBy("__p", "__u", "__c", "__v").agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__support", F.sum("__n").over(totals))
              .withColumn("__best", F.max(F.struct("__n", "__v")).over(totals)))
    return (ranked.filter(F.col("__best.__v") == F.col("__v"))
            .select("__p", "__u", "__c", F.col("__v").alias("suggested_value"),
                    (F.col("__n") / F.col("__support")).alias("confidence"), F.col("__support").alias("support")))
