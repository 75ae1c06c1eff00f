"""Agreement on entity attributes: what to write where the records of one entity disagree.

Every record repeats the attributes of its subject, biospecimen and assay material.  Where they
differ, the value that most records hold is proposed for all of them.

Most entities agree, so the least, greatest and number of values per entity and attribute come first, in
one aggregate.  Only the records of entities in dispute are then melted and their votes counted; both
steps aggregate before they shuffle, so a subject with a large share of all records is no burden.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, SHARED_FORMS, CatalogConfig
from sample_catalog.functions.text import blank_to_null, col
from sample_catalog.operators.columns import dictionary_rows


def level_attributes(records: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> dict[str, list[str]]:
    """Columns that belong to the entity, by the id column of each level that the records have."""
    fields = dictionary_rows(dictionary)
    found = {}
    for level in (level for level in config.levels.values() if level.key in records.columns):
        own = {r["field_name"] for r in fields if r["form_name"] in set(level.forms) - set(SHARED_FORMS)} | set(level.labels)
        found[level.key] = [c for c in records.columns if c in own and c != level.key]
    return found


def _votes(records: DataFrame, level: str, attributes: list[str]) -> DataFrame:
    """Records per value of every attribute on which an entity's records disagree."""
    rows = records.select(*[blank_to_null(col(c)).alias(c) for c in [level, *attributes]]).filter(col(level).isNotNull())
    differs = [F.when((F.min(col(c)) != F.max(col(c))) | F.count(col(c)).between(1, F.count("*") - 1), F.lit(c)) for c in attributes]
    disputed = (rows.groupBy(col(level).alias("entity_id")).agg(F.array_compact(F.array(*differs)).alias("disputed"))
                .filter(F.size("disputed") > 0))
    cells = F.array(*[F.struct(F.lit(c).alias("field_name"), col(c).alias("value")) for c in attributes])
    return (rows.join(disputed, col(level) == F.col("entity_id"))
            .select("entity_id", F.inline(F.filter(cells, lambda cell: F.array_contains("disputed", cell["field_name"]))))
            .groupBy(F.lit(level).alias("level"), "entity_id", "field_name", "value").agg(F.count("*").alias("n")))


def repair_plan(records: DataFrame, dictionary: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """One agreed value per entity and attribute that its records disagree on.

    Columns: ``level`` (the id column), ``entity_id, field_name, proposed_value`` (held by most records; null if several
    values tie), ``n_records`` of the entity, and ``n_to_change``, those that hold something else (null
    without a proposal).  ``""`` counts as null, and null as a value that is never proposed.
    """
    levels = [_votes(records, level, attributes)
              for level, attributes in level_attributes(records, dictionary, config).items() if attributes]
    votes = reduce(DataFrame.unionByName, levels)
    # values that equally many records hold, so that ties are seen without listing the values
    place = ["level", "entity_id", "field_name"]
    ranks = votes.groupBy(*place, "n").agg(F.count("value").alias("values"), F.max("value").alias("value"),
                                           F.sum("n").alias("held"))
    best = F.max(F.when(F.col("values") > 0, F.struct("n", "values", "value")))
    found = ranks.groupBy(*place).agg(F.sum("held").alias("n_records"), best.alias("best"))
    agreed = F.col("best.values") == 1
    return found.select(*place, F.when(agreed, F.col("best.value")).alias("proposed_value"), "n_records",
                        F.when(agreed, F.col("n_records") - F.col("best.n")).alias("n_to_change"))


def apply_repairs(records: DataFrame, plan: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Records with every proposed value of a repair plan written to all records of its entity."""
    for level in config.levels.values():
        if level.key not in records.columns:
            continue
        agreed = (plan.filter((F.col("level") == level.key) & F.col("proposed_value").isNotNull())
                  .groupBy(F.col("entity_id").alias("__entity"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("field_name", "proposed_value"))).alias("__agreed")))
        joined = records.join(agreed, col(level.key) == F.col("__entity"), "left")
        records = joined.select(*[F.coalesce(F.col("__agreed")[c], col(c)).alias(c) for c in records.columns])
    return records
