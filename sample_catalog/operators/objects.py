"""Object catalog: current state of listed data objects, checks and copy plans.

The current catalog keeps, per (bucket, key), the listing row with the
greatest (last_modified, listed_at, etag, listing_file).  It is computed with
``max`` over a struct led by those fields: an aggregate with map-side partial
aggregation, so repeated rows and re-listed objects collapse before the
shuffle.  Reports that attach record data to objects first aggregate objects
per tag, so a hot tag (one record tagged on a tenth of all objects) reaches
the join as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sample_catalog.config import DEFAULT, CatalogConfig
from sample_catalog.functions.text import col
from sample_catalog.functions.time import utc_date

ORDER = ("last_modified", "listed_at", "etag", "listing_file")
PAYLOAD = ("size", "storage_class", "molecular_id", "stage", "omics_type")
CATALOG_COLUMNS = ("bucket", "key", "size", "last_modified", "etag", "storage_class", "molecular_id", "stage",
                   "omics_type", "listed_at")
LOCATION_COLUMNS = ("s3Bucket", "s3Prefix", "s3DestinationBucket", "s3DestinationPrefix")


def current_objects(listing: DataFrame, with_versions: bool = False) -> DataFrame:
    """Latest listing row per (bucket, key); with ``with_versions`` also ``n_versions``.

    Rows tied on (last_modified, listed_at, etag, listing_file) are decided by
    the greatest (size, storage_class, molecular_id, stage, omics_type), nulls
    lowest, so the choice never depends on partitioning.

    ``n_versions`` counts distinct (last_modified, etag) pairs of the object:
    rows are first reduced per version, then per object, after one shuffle by object.
    """
    payload = [c for c in PAYLOAD if c in listing.columns]
    if not with_versions:
        best = listing.groupBy("bucket", "key").agg(F.max(F.struct(*ORDER, *payload)).alias("__w"))
        return best.select("bucket", "key", *[F.col(f"__w.{c}").alias(c) for c in ORDER + tuple(payload)])
    per_version = (listing.repartition("bucket", "key").groupBy("bucket", "key", "last_modified", "etag")
                   .agg(F.max(F.struct("listed_at", "listing_file", *payload)).alias("__v")))
    best = (per_version.groupBy("bucket", "key")
            .agg(F.max(F.struct("last_modified", F.col("__v.listed_at").alias("listed_at"), "etag",
                                F.col("__v.listing_file").alias("listing_file"),
                                *[F.col(f"__v.{c}").alias(c) for c in payload])).alias("__w"),
                 F.count(F.lit(1)).alias("n_versions")))
    return best.select("bucket", "key", *[F.col(f"__w.{c}").alias(c) for c in ORDER + tuple(payload)],
                       "n_versions")


def catalog_table(listing: DataFrame) -> DataFrame:
    """The current catalog with its published columns and version counts."""
    return current_objects(listing, with_versions=True).select(*CATALOG_COLUMNS, "n_versions")


def _tagged(c):
    return c.isNotNull() & (c != "")


def objects_per_record(current: DataFrame) -> DataFrame:
    """Per record tag: objects, bytes, distinct stages and modification range."""
    per_stage = (current.filter(_tagged(F.col("molecular_id")))
                 .groupBy("molecular_id", "stage")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s"),
                      F.min("last_modified").alias("lo"), F.max("last_modified").alias("hi")))
    return (per_stage.groupBy("molecular_id")
            .agg(F.sum("n").alias("n_objects"), F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("total_size"),
                 F.count("stage").alias("n_stages"), F.min("lo").alias("first_modified"),
                 F.max("hi").alias("last_modified")))


def tagged_objects(current: DataFrame, stored: DataFrame,
                   names: Sequence[str] = ("molecular_id", "stage", "omics_type", "file_type")) -> DataFrame:
    """Every object, listed or tagged since, with the tags it now carries: ``bucket, key``, the named tags, ``copied``.

    ``stored`` holds the tags that copies gave (``bucket, key, tags``).  They replace all tags of the
    listing, so a tag the copy did not give is null; ``copied`` marks these objects.
    """
    listed = current.select("bucket", "key", *[
        (col(name) if name in current.columns else F.lit(None).cast("string")).alias(f"__{name}") for name in names])
    copied = F.col("tags").isNotNull()
    return (listed.join(stored.select("bucket", "key", "tags"), ["bucket", "key"], "full_outer")
            .select("bucket", "key", *[F.when(copied, F.col("tags")[name]).otherwise(F.col(f"`__{name}`")).alias(name)
                                       for name in names], copied.alias("copied")))


def _record_keys(records: DataFrame, config: CatalogConfig) -> DataFrame:
    return records.select(col(config.key).alias("__key"))


def orphan_objects(current: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Current objects with no record tag (untagged) or a tag naming no record (unknown_record)."""
    cols = ["bucket", "key", "molecular_id", "size"]
    untagged = current.filter(~_tagged(F.col("molecular_id"))).select(*cols, F.lit("untagged").alias("reason"))
    tags = current.filter(_tagged(F.col("molecular_id"))).select("molecular_id").distinct()
    unknown_tags = tags.join(_record_keys(records, config), F.col("molecular_id") == F.col("__key"), "left_anti")
    # one row per unknown tag; a hot tag on the object side is split by adaptive skew handling
    unknown = (current.join(unknown_tags, "molecular_id", "left_semi")
               .select(*cols, F.lit("unknown_record").alias("reason")))
    return untagged.unionByName(unknown)


def records_without_objects(current: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Records whose key is the tag of no current object; ``""`` made null in the output."""
    tags = current.select(F.col("molecular_id").alias("__tag")).filter(F.col("__tag").isNotNull()).distinct()
    out = records.join(tags, col(config.key) == F.col("__tag"), "left_anti")
    return out.select(col(config.key), F.nullif(col(config.group), F.lit("")).alias(config.group),
                      F.nullif(col("subject_id"), F.lit("")).alias("subject_id"))


def bucket_stage_summary(current: DataFrame) -> DataFrame:
    """Per (bucket, stage): objects, bytes and distinct record tags."""
    per_tag = (current.groupBy("bucket", "stage", "molecular_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")))
    return (per_tag.groupBy("bucket", "stage")
            .agg(F.sum("n").alias("n_objects"), F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("total_size"),
                 F.count_if(_tagged(F.col("molecular_id"))).alias("n_records")))


def storage_by_access_group(current: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT,
                            unmatched: str = "(unmatched)") -> DataFrame:
    """Current object bytes attributed to the access group of the tagged record.

    Objects are pre-aggregated per tag, then joined to records (one row per
    tag), so a hot tag adds no skew to the join.
    """
    per_tag = (current.groupBy("molecular_id")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("s")))
    groups = records.select(col(config.key).alias("__key"),
                            F.nullif(col(config.group), F.lit("")).alias("__group"))
    joined = per_tag.join(groups, F.col("molecular_id") == F.col("__key"), "left")
    g = F.when(F.col("__key").isNull(), F.lit(unmatched)).otherwise(F.col("__group")).alias(config.group)
    return (joined.groupBy(g)
            .agg(F.sum("n").alias("n_objects"), F.sum("s").alias("total_size"),
                 F.count("__key").alias("n_records")))


def duplicate_content(current: DataFrame) -> DataFrame:
    """Current non-empty objects whose etag is shared by two or more objects.

    The current catalog is computed once in the plan: the etag counts and the
    objects they are joined to share one exchange.
    """
    sized = current.filter(F.col("size") > 0)
    groups = sized.groupBy("etag").agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)
    # one row per shared etag; a hot etag on the object side is split by adaptive skew handling
    return sized.join(groups, "etag", "inner").select("etag", "bucket", "key", "size", "n_copies")


def late_listed(listing: DataFrame, days: float = 30.0) -> DataFrame:
    """Object versions first listed more than ``days`` after their last modification."""
    versions = (listing.groupBy("bucket", "key", "etag", "last_modified")
                .agg(F.min("listed_at").alias("first_listed")))
    micros = F.unix_micros("first_listed") - F.unix_micros("last_modified")
    return (versions.filter(micros > F.lit(int(days * 86_400_000_000)))
            .select("bucket", "key", "etag", "last_modified", "first_listed",
                    (micros / F.lit(86_400_000_000.0)).alias("delay_days")))


def storage_history(listing: DataFrame) -> DataFrame:
    """Per bucket and month (UTC): the objects that exist at the month's end, and their bytes.

    Each object is reduced to its last version of every month in which it changed.  What
    these versions add to the version before is summed per bucket and month, and the sums
    are carried forward, so months without changes cost nothing until the end.  A bucket
    begins with its first object; all end with the last month of the whole listing.
    """
    month = F.trunc(utc_date(F.col("last_modified"), listing.sparkSession), "month")
    versions = (listing.groupBy("bucket", "key", month.alias("month"))
                .agg(F.max(F.struct(*ORDER, "size"))["size"].alias("size")))
    size = F.coalesce("size", F.lit(0))
    before = F.lag(size).over(Window.partitionBy("bucket", "key").orderBy("month"))
    changes = (versions.select("bucket", "month", F.when(before.isNull(), 1).otherwise(0).alias("objects"),
                               (size - F.coalesce(before, F.lit(0))).alias("bytes"))
               .groupBy("bucket", "month").agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes")))
    # from here on there is at most one row per bucket and month
    so_far = Window.partitionBy("bucket").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.max("month").over(Window.partitionBy(F.lit(0))))
    return (changes.select("bucket", F.sum("objects").over(so_far).alias("n_objects"),
                           F.sum("bytes").over(so_far).alias("total_size"), "month", until.alias("until"))
            .select("bucket", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
                    "n_objects", "total_size"))


def latest_summaries(summaries: DataFrame, prefix: str = "tg") -> DataFrame:
    """Per (bucket, stage) the stored summary with greatest generated_at, then summary_file."""
    rows = summaries.filter(F.col("prefix") == prefix)
    best = (rows.groupBy("bucket", "stage")
            .agg(F.max(F.struct("generated_at", "summary_file", "n_objects", "total_size")).alias("__w")))
    return best.select("bucket", "stage", F.col("__w.generated_at").alias("generated_at"),
                       F.col("__w.n_objects").alias("summary_n_objects"),
                       F.col("__w.total_size").alias("summary_total_size"))


def summary_drift(current: DataFrame, summaries: DataFrame, prefix: str = "tg") -> DataFrame:
    """Latest stored summary per (bucket, stage) against counts of the current catalog."""
    stored = latest_summaries(summaries, prefix).alias("s")
    counted = (current.groupBy("bucket", "stage")
               .agg(F.count(F.lit(1)).alias("catalog_n_objects"),
                    F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("catalog_total_size"))).alias("c")
    cond = (F.col("s.bucket") == F.col("c.bucket")) & F.col("s.stage").eqNullSafe(F.col("c.stage"))
    joined = stored.join(counted, cond, "full_outer")
    return joined.select(F.coalesce("s.bucket", "c.bucket").alias("bucket"),
                         F.when(F.col("s.bucket").isNotNull(), F.col("s.stage")).otherwise(F.col("c.stage"))
                         .alias("stage"),
                         "s.generated_at", "s.summary_n_objects", "s.summary_total_size",
                         "c.catalog_n_objects", "c.catalog_total_size",
                         (F.col("c.catalog_n_objects") - F.col("s.summary_n_objects")).alias("n_objects_diff"))


def size_quantiles(current: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                   accuracy: int = 10_000) -> DataFrame:
    """Approximate size quantiles per stage tag (observed sizes, rank error at most n/accuracy)."""
    sized = current.filter(F.col("size").isNotNull())
    q = F.percentile_approx("size", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (sized.groupBy("stage").agg(F.count("size").alias("n_objects"), q.alias("__q"))
            .select("stage", "n_objects", *[F.col("__q")[i].cast("long").alias(n) for i, n in enumerate(names)]))


# ---------------------------------------------------------------------------
# Copy manifests
# ---------------------------------------------------------------------------

def check_manifest(manifest: DataFrame, records: DataFrame, config: CatalogConfig = DEFAULT) -> DataFrame:
    """Refused manifest rows with reasons, one row per distinct row and reason.

    Reasons: missing_record_tag, unknown_record, shared_destination (another
    distinct row has the same destination), repeated_row.
    """
    cols = manifest.columns
    rows = manifest.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    dests = (rows.groupBy("s3DestinationBucket", "s3DestinationPrefix")
             .agg(F.count(F.lit(1)).alias("__dest_rows")))
    keys = records.select(col(config.key).alias("__key"), F.lit(True).alias("__known"))
    joined = (rows.join(dests, ["s3DestinationBucket", "s3DestinationPrefix"], "left")
              .join(keys, F.col("molecular_id") == F.col("__key"), "left"))
    missing = ~_tagged(F.col("molecular_id"))
    reasons = F.array(
        F.when(missing, F.lit("missing_record_tag")),
        F.when(~missing & F.col("__known").isNull(), F.lit("unknown_record")),
        F.when(F.col("__dest_rows") > 1, F.lit("shared_destination")),
        F.when(F.col("n_rows") > 1, F.lit("repeated_row")),
    )
    return joined.select("molecular_id", *LOCATION_COLUMNS,
                         F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"), "n_rows")


def plan_object_copy(manifest: DataFrame, exclude: Sequence[str] = ("manifest_file",)) -> DataFrame:
    """One copy instruction per manifest row with a tag map of its other columns.

    The tags are every column except the four location columns and
    ``exclude``; null values stay null map values.
    """
    required = ("molecular_id",) + LOCATION_COLUMNS
    missing = [c for c in required if c not in manifest.columns]
    if missing:
        raise ValueError(f"the manifest lacks {missing}")
    tags = [c for c in manifest.columns if c not in LOCATION_COLUMNS and c not in set(exclude)]
    tag_map = F.map_from_arrays(F.array(*[F.lit(c) for c in tags]),
                                F.array(*[col(c).cast("string") for c in tags]))
    return manifest.select(*LOCATION_COLUMNS, tag_map.alias("tagSet"))
