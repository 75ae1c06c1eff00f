"""The standard cleaned extract of records and the access-group listing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import blank_to_null, col
from sample_catalog.operators.columns import (
    blanks_to_null,
    drop_empty_columns,
    drop_status_columns,
    profile_columns,
    select_fields,
)


def access_groups(records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Access groups present in records with their record counts; ``""`` counts as null."""
    g = blank_to_null(col(config.group)).alias(config.group)
    return records.groupBy(g).agg(F.count(F.lit(1)).alias("n_records"))


def _normalise_groups(groups) -> list[str] | None:
    if groups is None:
        return None
    if isinstance(groups, str):
        groups = [groups]
    groups = list(groups)
    if not groups or groups == ["all"]:
        return None
    return groups


def filter_access_groups(df: DataFrame, groups, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Keep rows of the named access groups (exact text); ``None`` or ``"all"`` keeps every row.

    A named group that no row carries raises ``ValueError``; the check is one
    small aggregate job over the group column.
    """
    wanted = _normalise_groups(groups)
    if wanted is None:
        return df
    kept = df.filter(col(config.group).isin(wanted))
    row = kept.agg(*[F.count_if(col(config.group) == F.lit(g)).alias(f"g{i}") for i, g in enumerate(wanted)]).collect()[0]
    _check_groups(wanted, [row[f"g{i}"] for i in range(len(wanted))])
    return kept


def annotate(records: DataFrame, dictionary: DataFrame | None = None, groups=None,
             harmonized_only: bool = False, keep_empty: bool = False,
             config: CatalogConfig = DEFAULT) -> DataFrame:
    """Cleaned extract: status columns removed, blanks made null, group filter, empty columns dropped.

    Steps, in this order: drop ``_complete`` columns; with ``harmonized_only``
    keep the key, the group and the dictionary fields of forms whose name
    contains the harmonized pattern, in position order; turn ``""`` into null;
    keep the named access groups (``None`` or ``"all"`` keeps all, a list keeps
    any listed group, a group no record carries raises ``ValueError``); drop
    columns that are empty or all ``"0"`` among the kept rows.  Dropping columns
    and checking groups share one aggregate job; the result is a lazy projection.
    """
    df = drop_status_columns(records, config)
    if harmonized_only:
        if dictionary is None:
            raise ValueError("harmonized extract needs the field dictionary")
        df = select_fields(df, dictionary, form_pattern=config.harmonized_form_pattern,
                           lead=(config.key, config.group), config=config)
    df = blanks_to_null(df)
    if keep_empty:
        return filter_access_groups(df, groups, config)
    wanted = _normalise_groups(groups) or []
    if wanted:
        df = df.filter(col(config.group).isin(wanted))
    profile = profile_columns(df, ("0",), {f"g{i}": (config.group, g) for i, g in enumerate(wanted)})
    _check_groups(wanted, [profile["extra"][f"g{i}"] for i in range(len(wanted))])
    return drop_empty_columns(df, (config.key,), profile=profile)


def _check_groups(wanted: Sequence[str], counts: Sequence[int]) -> None:
    missing = [g for g, n in zip(wanted, counts) if not n]
    if missing:
        raise ValueError(f"no record carries access group(s) {missing}")
