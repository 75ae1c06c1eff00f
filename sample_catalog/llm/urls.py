"""Judging urls by rules and, where no rule fits, by how their characters read.

Two variable-order Markov models of characters are counted in Spark, one from
urls that the rules allow and one from urls that they block.  A character's
probability mixes the orders: each longer context trusts its own counts the
more, the more often and the less variedly it was continued (Witten-Bell
smoothing).  The difference of the two log-likelihoods, divided by the number
of characters, is compared with a threshold that is set on the same urls.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sample_catalog.llm.batches import written

# Characters that the models tell apart; every other character counts as "?".
ALPHABET = "^$abcdefghijklmnopqrstuvwxyz0123456789-._/?"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Lower-case host of a url: after ``://`` up to a slash, question mark, hash or the end; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a url: after the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its name and verdict, or null."""
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def trigrams(url: Column) -> Column:
    """Every character of a url with the two before it; marks stand for its start and its end."""
    known = F.regexp_replace(F.lower(url), r"[^a-z0-9\-._/]", "?")
    marked = F.concat(F.lit("^^"), known, F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(marked) - 2), lambda i: F.substr(marked, i, F.lit(3)))


def character_model(urls: DataFrame) -> DataFrame:
    """``gram, log_ratio`` for every three characters of the alphabet: how much likelier the last
    one is after the other two in blocked than in allowed urls (natural logarithm).

    ``urls`` has ``url`` and ``verdict`` (allow or block).  The table has one row per
    trigram of the alphabet, a fixed number, whatever the number of urls.
    """
    verdicts, place = ("allow", "block"), F.col("id")
    size = len(ALPHABET)
    counts = (urls.select("verdict", F.explode(trigrams(F.col("url"))).alias("gram")).groupBy("gram")
              .agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in verdicts]))
    letter = lambda at: F.substring(F.lit(ALPHABET), (at % size + 1).cast("int"), 1)
    grams = (urls.sparkSession.range(size ** 3)
             .select(letter(F.floor(place / size ** 2)).alias("a"), letter(F.floor(place / size)).alias("b"),
                     letter(place).alias("c"))
             .withColumn("gram", F.concat("a", "b", "c")).join(counts, "gram", "left").fillna(0, list(verdicts)))
    model = None
    for context in ([], ["b"], ["a", "b"]):
        level = grams.groupBy(*context, "c").agg(*[F.sum(v).alias(v) for v in verdicts])
        if model is None:
            level = level.withColumns({f"p_{v}": F.lit(1.0 / size) for v in verdicts})
        else:
            level = level.join(model, [*context[1:], "c"])
        together = Window.partitionBy(*context or [F.lit(0)])
        smoothed = {}
        for v in verdicts:
            seen, kinds = F.sum(v).over(together), F.count_if(F.col(v) > 0).over(together)
            smoothed[f"p_{v}"] = (F.when(seen > 0, (F.col(v) + kinds * F.col(f"p_{v}")) / (seen + kinds))
                                  .otherwise(F.col(f"p_{v}")))
        model = level.withColumns(smoothed).drop(*verdicts)
    return model.select(F.concat("a", "b", "c").alias("gram"), (F.log("p_block") - F.log("p_allow")).alias("log_ratio"))


def block_scores(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``url, score`` of every distinct url: its mean log ratio per character, above zero if it
    reads more like blocked urls.  The model is small by construction, so it is broadcast.

    Urls are few bytes but much work, so their number of tasks is set and not left to their size.
    """
    tasks = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (urls.select("url").repartition(tasks, "url").distinct().select("url", F.explode(trigrams(F.col("url"))).alias("gram"))
            .join(F.broadcast(model), "gram").groupBy("url").agg(F.avg("log_ratio").alias("score")))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page's url.

    The longest rule that fits host and path decides; other urls are blocked if the
    score of all their characters, from the scheme to the query and fragment,
    exceeds the threshold half way between the mean scores of blocked and of
    allowed urls.  Models and means come from all urls that a rule decides.

    A null url, or one without ``://``, has an empty host and path and fits no rule;
    a null url is judged as an empty text.  If no rule allows or none blocks any url, there is
    nothing to tell them apart by and urls without a rule are allowed.  Repeated
    rows are judged alike; other columns are ignored.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         F.coalesce("url", F.lit("")).alias("url"))
    ruled = (split.withColumn("fit", longest_rule(F.col("host"), F.col("path"), rules))
             .select("page_id", "host", "path", "url", "fit.rule", "fit.verdict"))
    known = ruled.filter(F.col("verdict").isNotNull())
    scores = written(block_scores(ruled, character_model(known)), "url-scores")
    means = dict(known.join(scores, "url").groupBy("verdict").agg(F.avg("score")).collect())
    threshold = sum(means.values()) / 2 if len(means) == 2 else float("inf")
    by_model = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return ruled.join(scores, "url").select("page_id", "host", "path", "rule",
                                            F.coalesce("verdict", by_model).alias("verdict"), "score")
