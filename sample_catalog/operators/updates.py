"""Record updates: upserts from uploads, annotation copies and request checks.

The winning upload row per key is chosen with a ``max`` over a struct whose
leading fields are the ordering keys.  It is an aggregate with map-side
partial aggregation, so a key repeated in many uploads collapses before the
shuffle instead of landing whole in one window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import as_text, blank_to_null, col, is_blank_key
from sample_catalog.operators.columns import dictionary_rows


# ---------------------------------------------------------------------------
# Upserts
# ---------------------------------------------------------------------------

def patched_columns(records: DataFrame, uploads: DataFrame, dictionary: DataFrame,
                    config: CatalogConfig = DEFAULT) -> list[str]:
    """Upload columns that may patch records: record columns that are fields or the group."""
    fields = {r["field_name"] for r in dictionary_rows(dictionary)} | {config.group}
    present = set(records.columns)
    return [c for c in uploads.columns if c != config.key and c in present and c in fields]


def winning_uploads(uploads: DataFrame, columns: Sequence[str], order: Sequence[str] = (
        "submitted_at", "upload_file", "row_in_file"), config: CatalogConfig = DEFAULT) -> DataFrame:
    """The latest upload row per key; rows without a key are left out.

    Returns the key, the ordering columns and the patch columns as text.
    """
    keyed = uploads.filter(~is_blank_key(col(config.key)))
    payload = [col(o).alias(o) for o in order] + [
        as_text(col(c), uploads.schema[c].dataType).alias(c) for c in columns]
    best = keyed.groupBy(col(config.key)).agg(F.max(F.struct(*payload)).alias("__w"))
    return best.select(col(config.key), *[F.col(f"__w.{o}").alias(o) for o in order],
                       *[F.col("__w").getField(c).alias(c) for c in columns])


def set_aside_uploads(uploads: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Upload rows without a usable key (null, ``""`` or ``"NA"``)."""
    return uploads.filter(is_blank_key(col(config.key)))


def _is_value(c: Column) -> Column:
    return c.isNotNull() & ~c.isin("", "NA")


def upsert(records: DataFrame, winners: DataFrame, columns: Sequence[str],
           config: CatalogConfig = DEFAULT) -> DataFrame:
    """Merge winning patches into records by key.

    A patch value that is null, ``""`` or ``"NA"`` keeps the stored value; any
    other value replaces it.  New keys are inserted with unpatched columns null.
    """
    r = records.alias("r")
    w = winners.select(col(config.key).alias("__k"), *[col(c).alias(f"__p_{c}") for c in columns])
    joined = r.join(w, F.col(f"r.{config.key}") == F.col("__k"), "full_outer")
    patch = set(columns)
    out = []
    for c in records.columns:
        stored = F.col(f"r.`{c}`")
        if c == config.key:
            out.append(F.coalesce(stored, F.col("__k")).alias(c))
        elif c in patch:
            p = F.col(f"`__p_{c}`")
            out.append(F.when(_is_value(p), p).otherwise(stored).alias(c))
        else:
            out.append(stored.alias(c))
    return joined.select(out)


def upsert_uploads(records: DataFrame, uploads: DataFrame, dictionary: DataFrame,
                   config: CatalogConfig = DEFAULT) -> DataFrame:
    """Apply uploads to records: latest row per key wins, new keys are inserted."""
    cols = patched_columns(records, uploads, dictionary, config)
    return upsert(records, winning_uploads(uploads, cols, config=config), cols, config)


def upload_receipts(records: DataFrame, uploads: DataFrame, dictionary: DataFrame,
                    config: CatalogConfig = DEFAULT) -> DataFrame:
    """Per upload file, what the upsert makes of its rows.

    A row is set aside (no usable key), superseded (another row wins its key),
    inserted (a new key), updated (it changes a stored value) or unchanged.  Rows
    with the same file and position are copies and count once.
    """
    place = ["upload_file", "row_in_file"]
    cols = patched_columns(records, uploads, dictionary, config)
    winners = winning_uploads(uploads, cols, config=config)
    stored = records.select(col(config.key), F.lit(True).alias("__old"), *[col(c).alias(f"__old_{c}") for c in cols])
    changes = [_is_value(col(c)) & ~col(c).eqNullSafe(F.col(f"`__old_{c}`")) for c in cols]
    outcome = (F.when(F.col("__old").isNull(), "inserted")
               .when(F.exists(F.array(F.lit(False), *changes), lambda x: x), "updated").otherwise("unchanged"))
    won = winners.join(stored, config.key, "left").select(*place, outcome.alias("__outcome"))
    rows = uploads.groupBy(*place).agg(F.count(F.lit(1)).alias("__n"), F.max(is_blank_key(col(config.key))).alias("__blank"))
    found = rows.join(won, place, "left").withColumn(
        "__outcome", F.when(F.col("__blank"), "set_aside").otherwise(F.coalesce("__outcome", F.lit("superseded"))))
    kinds = ("set_aside", "superseded", "inserted", "updated", "unchanged")
    return found.groupBy("upload_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("__n") - 1).alias("n_copies"),
        *[F.count_if(F.col("__outcome") == k).alias(f"n_{k}") for k in kinds])


def upload_diffs(records: DataFrame, uploads: DataFrame, dictionary: DataFrame,
                 config: CatalogConfig = DEFAULT) -> DataFrame:
    """Each winning upload value that would change a stored value of an existing record."""
    cols = patched_columns(records, uploads, dictionary, config)
    w = winning_uploads(uploads, cols, config=config)
    stored = records.select(col(config.key), *[col(c).alias(f"__old_{c}") for c in cols])
    joined = w.join(stored, config.key, "inner")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("field_name"), F.col(f"`__old_{c}`").alias("old_value"),
                 col(c).alias("new_value")) for c in cols]))
    return (joined.select(col(config.key), "upload_file", "row_in_file", cells.alias("__c"))
            .select(col(config.key), "__c.field_name", "__c.old_value", "__c.new_value",
                    "upload_file", "row_in_file")
            .filter(_is_value(F.col("new_value")) & ~F.col("new_value").eqNullSafe(F.col("old_value"))))


def group_changes(uploads: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Upload rows that would move an existing record to another access group."""
    g = config.group
    stored = records.select(col(config.key), col(g).alias("old_group"))
    rows = (uploads.filter(_is_value(col(g)))
            .select("upload_file", "row_in_file", col(config.key), col(g).alias("new_group"))
            .dropDuplicates(["upload_file", "row_in_file"]))
    return (rows.join(stored, config.key, "inner")
            .filter(~F.col("new_group").eqNullSafe(F.col("old_group")))
            .select("upload_file", "row_in_file", col(config.key), "old_group", "new_group"))


# ---------------------------------------------------------------------------
# Copying annotations
# ---------------------------------------------------------------------------

def check_copy_pairs(pairs: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """One row per pair and failed rule.

    Rules: missing_source, unknown_source, unknown_target, self_copy,
    repeated_target, bad_type, chained (the source is another pair's target).
    Record keys and target counts are merged into one keyed table, which the
    exploded pair ends meet in a single join.
    """
    known = records.select(col(config.key).alias("__key"), F.lit(True).alias("__known"),
                           F.lit(None).cast("long").alias("__tn"))
    targets = pairs.groupBy(F.col("copy_to").alias("__key")).agg(F.count(F.lit(1)).alias("__tn"))
    keyed = (known.unionByName(targets.select("__key", F.lit(None).cast("boolean").alias("__known"), "__tn"))
             .groupBy("__key").agg(F.max("__known").alias("__known"), F.max("__tn").alias("__tn")))
    ends = _pair_ends(pairs).join(keyed, "__key", "left")
    flags = (ends.groupBy("pair_id")
             .agg(F.max(F.when(F.col("role") == "s", F.col("__known"))).alias("__src_known"),
                  F.max(F.when(F.col("role") == "t", F.col("__known"))).alias("__dst_known"),
                  F.max(F.when(F.col("role") == "s", F.col("__tn"))).alias("__as_target"),
                  F.max(F.when(F.col("role") == "t", F.col("__tn"))).alias("__tn")))
    valid_types = F.array(*[F.lit(t) for t in config.annotation_types])
    p = pairs.join(flags, "pair_id", "left")
    same = F.col("copy_from").eqNullSafe(F.col("copy_to"))
    chained = (F.coalesce(F.col("__as_target"), F.lit(0)) - F.when(same, 1).otherwise(0)) > 0
    bad_type = F.size(F.array_except(F.coalesce(F.col("annotation_types"), F.array().cast("array<string>")),
                                     valid_types)) > 0
    reasons = F.array(
        F.when(F.col("copy_from").isNull(), F.lit("missing_source")),
        F.when(F.col("copy_from").isNotNull() & F.col("__src_known").isNull(), F.lit("unknown_source")),
        F.when(F.col("__dst_known").isNull(), F.lit("unknown_target")),
        F.when(same, F.lit("self_copy")),
        F.when(F.col("__tn") > 1, F.lit("repeated_target")),
        F.when(bad_type, F.lit("bad_type")),
        F.when(F.col("copy_from").isNotNull() & chained, F.lit("chained")),
    )
    return p.select("pair_id", F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"))


def _pair_ends(pairs: DataFrame, *extra: str) -> DataFrame:
    """One row per pair end: ``pair_id, role ('s' source, 't' target), __key`` and ``extra`` columns."""
    ends = F.array(F.struct(F.lit("s").alias("role"), F.col("copy_from").alias("__key")),
                   F.struct(F.lit("t").alias("role"), F.col("copy_to").alias("__key")))
    return (pairs.select("pair_id", *extra, F.explode(ends).alias("__end"))
            .select("pair_id", *extra, "__end.role", "__end.__key"))


def candidate_copy_pairs(pairs: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Pairs that pass the checks needing no records: a source, known types, a target in no other pair."""
    repeated = pairs.groupBy("copy_to").agg(F.count(F.lit(1)).alias("__tn")).filter("__tn > 1")
    valid_types = F.array(*[F.lit(t) for t in config.annotation_types])
    return (pairs.filter(F.col("copy_from").isNotNull())
            .filter(F.size(F.array_except(F.coalesce(F.col("annotation_types"), F.array().cast("array<string>")),
                                          valid_types)) == 0)
            .join(repeated, "copy_to", "left_anti"))


def valid_copy_pairs(pairs: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Pairs whose source and target each name one record, whose target is unique and types known.

    Both ends are matched to the record keys in one join of the exploded ends;
    a pair is kept when exactly two record rows answer it (one per end), so a
    key stored twice invalidates the pair.
    """
    cand = candidate_copy_pairs(pairs, config)
    keys = records.select(col(config.key).alias("__key"))
    found = (_pair_ends(cand).join(keys, "__key", "inner")
             .groupBy("pair_id").agg(F.count(F.lit(1)).alias("__ends")).filter("__ends = 2"))
    return cand.join(found.select("pair_id"), "pair_id", "left_semi")


def copy_annotations(records: DataFrame, pairs: DataFrame, dictionary: DataFrame, overwrite: bool | None,
                     config: CatalogConfig = DEFAULT) -> DataFrame:
    """Copy tagged annotation fields from source to target records, one row per pair and field.

    Fields of a pair: the key, the access group and record columns whose
    dictionary annotation is ``id`` or one of the pair's types.  ``""`` counts
    as null.  Fill mode keeps a non-null target value and otherwise takes the
    source's; overwrite mode takes the source's value, nulls included, but
    keeps the target's key and group.  ``changed`` compares with the stored
    target value, null differing from text.  All pairs read the same records,
    so copies do not chain.  Only pairs whose ``overwrite`` flag equals
    ``overwrite`` are processed, or every pair in its own mode when
    ``overwrite`` is None; validity (both ends are records, the target is in
    no other pair, known types) is judged over all pairs.

    Each pair is exploded into its two ends, which meet the records in a
    single join; the two end rows are folded back per pair.
    """
    present = set(records.columns)
    tag_of = {}
    for r in dictionary_rows(dictionary):
        name, tag = r["field_name"], r.get("field_annotation")
        if name in present and name not in tag_of and name not in (config.key, config.group):
            tag_of[name] = tag
    fields = [config.key, config.group] + list(tag_of)
    cand = candidate_copy_pairs(pairs, config)
    if overwrite is not None:
        cand = cand.filter(F.col("overwrite") == F.lit(overwrite))
    slim = records.select(col(config.key).alias("__key"),
                          F.struct(*[blank_to_null(col(c)).alias(c) for c in fields]).alias("__row"))
    ends = _pair_ends(cand, "copy_to", "annotation_types", "overwrite").join(slim, "__key", "inner")
    per_pair = (ends.groupBy("pair_id", "copy_to")
                .agg(F.max(F.when(F.col("role") == "s", F.col("__row"))).alias("__s"),
                     F.max(F.when(F.col("role") == "t", F.col("__row"))).alias("__t"),
                     F.max("annotation_types").alias("annotation_types"),
                     F.max("overwrite").alias("__over"),
                     F.count(F.lit(1)).alias("__ends"))
                .filter(F.col("__ends") == 2))
    over = F.lit(overwrite) if overwrite is not None else F.coalesce(F.col("__over"), F.lit(False))
    cells = []
    for c in fields:
        s, t = F.col("__s").getField(c), F.col("__t").getField(c)
        if c == config.key:
            value, wanted = t, F.lit(True)
        elif c == config.group:
            value, wanted = F.when(over, t).otherwise(F.coalesce(t, s)), F.lit(True)
        else:
            tag = tag_of[c]
            value = F.when(over, s).otherwise(F.coalesce(t, s))
            wanted = F.lit(tag == "id") if tag is not None else F.lit(False)
            if tag is not None and tag != "id":
                wanted = F.array_contains(F.col("annotation_types"), F.lit(tag))
        cells.append(F.when(wanted, F.struct(F.lit(c).alias("field_name"), value.alias("value"),
                                             (~value.eqNullSafe(t)).alias("changed"))))
    exploded = per_pair.select("pair_id", F.col("copy_to").alias(config.key),
                               F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("__c"))
    return exploded.select("pair_id", col(config.key), "__c.field_name", "__c.value", "__c.changed")


def copy_patch(records: DataFrame, cells: DataFrame, config: CatalogConfig = DEFAULT,
               blanks_to_null: bool = False, keep_others: bool = False) -> DataFrame:
    """Fold copy results (pair, key, field, value) back into record rows with every column.

    One row per target of a valid pair, also where nothing changed.  Changed
    cells are gathered per target into a field-to-value map (at most one entry
    per record column), which the target row then reads from.  With
    ``blanks_to_null`` the unchanged fields of the copy are written too, which turns
    their ``""`` into null.  With ``keep_others`` the records that are no pair's target are
    returned too, as they are.
    """
    entry = F.when(F.col("changed") | F.lit(blanks_to_null), F.struct("field_name", "value"))
    patches = (cells.groupBy(F.col(config.key).alias("__k"))
               .agg(F.map_from_entries(F.collect_list(entry)).alias("__m")))
    r = records.alias("r")
    joined = r.join(patches, F.col(f"r.{config.key}") == F.col("__k"), "left" if keep_others else "inner")
    out = [F.col(f"r.{config.key}").alias(config.key)]
    for c in records.columns:
        if c == config.key:
            continue
        out.append(F.when(F.map_contains_key("__m", F.lit(c)), F.col("__m")[c])
                   .otherwise(F.col(f"r.`{c}`")).alias(c))
    return joined.select(out)


# ---------------------------------------------------------------------------
# Chains of copy requests
# ---------------------------------------------------------------------------

def chain_roots(pairs: DataFrame) -> DataFrame:
    """Resolve each copy target to the record its annotations ultimately come from.

    Per target the latest pair (greatest ``requested_at``, then ``pair_id``)
    names its parent.  Pointer jumping doubles the followed path each round, so
    a chain of length L resolves in log2(L) rounds; each round is checkpointed
    to the shared work folder.  Targets still unresolved once the jumped length
    exceeds the number of targets lie on or lead into a cycle.
    Returns ``molecular_id, root, depth, in_cycle``.
    """
    from sample_catalog.session import work_dir

    spark = pairs.sparkSession
    work_dir(spark)
    kept = (pairs.filter(F.col("copy_from").isNotNull() & (F.col("copy_from") != F.col("copy_to")))
            .groupBy("copy_to")
            .agg(F.max(F.struct("requested_at", "pair_id", "copy_from")).alias("__w"))
            .select(F.col("copy_to").alias("node"), F.col("__w.copy_from").alias("anc")))
    targets = kept.select(F.col("node").alias("__t")).withColumn("__is_t", F.lit(True))
    # state: node, anc (current ancestor), depth (steps to anc), done (anc is no target)
    state = (kept.join(targets, F.col("anc") == F.col("__t"), "left")
             .select("node", "anc", F.lit(1).alias("depth"), F.col("__is_t").isNull().alias("done")))
    state = state.checkpoint(eager=True)
    n_targets = state.count()
    jumped = 1
    while True:
        open_count = state.filter(~F.col("done")).count()
        if open_count == 0 or jumped > n_targets:
            break
        nxt = state.select(F.col("node").alias("__n"), F.col("anc").alias("__a"), F.col("depth").alias("__d"),
                           F.col("done").alias("__done"))
        state = (state.join(nxt, (~F.col("done")) & (F.col("anc") == F.col("__n")), "left")
                 .select("node",
                         F.when(F.col("__n").isNotNull(), F.col("__a")).otherwise(F.col("anc")).alias("anc"),
                         (F.col("depth") + F.coalesce(F.col("__d"), F.lit(0))).alias("depth"),
                         F.when(F.col("__n").isNotNull(), F.col("__done")).otherwise(F.col("done")).alias("done")))
        state = state.checkpoint(eager=True)
        jumped *= 2
    return state.select(F.col("node").alias("molecular_id"),
                        F.when(F.col("done"), F.col("anc")).alias("root"),
                        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"),
                        (~F.col("done")).alias("in_cycle"))
