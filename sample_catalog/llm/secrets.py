"""Finding secrets in documents through a trigram index.

Every rule is a regular expression.  From it follows which sequences of three
characters a match must hold, as a Boolean query ("Regular Expression Matching
with a Trigram Index", Cox 2012).  The index lists the documents of each such
trigram; intersecting its lists leaves few candidates, and only those are
searched with the expression.  A rule without a mandatory trigram is searched in
every document.  All of it is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sample_catalog.llm.batches import unused_name, written


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret; matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

# A query is clauses that must all hold; a clause is alternatives; an alternative is trigrams that must all occur.
Query = tuple[frozenset[frozenset[str]], ...]
MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The trigrams (in lower case) that any match of ``pattern`` holds; empty if none is certain."""
    clauses: list[frozenset[frozenset[str]]] = []

    def require(strings: set[str]) -> None:
        alternatives = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        if strings and frozenset() not in alternatives:
            clauses.append(frozenset(alternatives))

    def walk(items) -> set[str] | None:
        """All strings that ``items`` can match, or None if they are too many; then what is certain is required."""
        strings, whole = {""}, True
        for operation, value in items:
            name = str(operation)
            options: set[str] | None = None
            if name == "LITERAL":
                options = {chr(value).lower()}
            elif name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
                options = {chr(c).lower() for _, c in value}
            elif name == "SUBPATTERN":
                options = walk(value[3])
            elif name == "BRANCH":
                found = [enumerated(branch) for branch in value[1]]
                options = None if None in found else set().union(*found)
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                once = enumerated(value[2])
                options = None if once is None else once | {""}
            elif name == "AT":
                continue
            joined = None if options is None else {a + b for a in strings for b in options}
            if joined is None or len(joined) > MOST_STRINGS:
                require(strings)
                strings, whole = options or {""}, False
            else:
                strings = joined
        if not whole:
            require(strings)
        return strings if whole else None

    def enumerated(items) -> set[str] | None:
        """Like ``walk`` for parts that may be absent, which require nothing."""
        before = len(clauses)
        strings = walk(items)
        del clauses[before:]
        return strings

    strings = walk(re._parser.parse(pattern))
    if strings is not None:
        require(strings)
    return tuple(clauses)


def trigram_index(documents: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``trigram, doc_id``: the posting list of every one of ``trigrams``, letter case aside."""
    lower = documents.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """``doc_id, kinds``: the rules whose trigram query each document meets; documents that meet none are left out."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        query = trigram_query(rule.pattern)
        meets = F.lit(bool(query))
        for clause in query:
            some = F.lit(False)
            for alternative in sorted(clause, key=sorted):
                every = F.lit(True)
                for trigram in sorted(alternative):
                    every = every & F.array_contains("held", trigram)
                some = some | every
            meets = meets & some
        kinds.append(F.when(meets, F.lit(rule.kind)))
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).filter(F.size("kinds") > 0)


def _matches(text: Column, rule: SecretRule, order: int) -> Column:
    """Structs (start, order, end, kind) of the rule's matches in ``text``, in characters.

    The text between the matches gives their places: each starts after all
    matches and gaps before it.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("match"), kept.alias("kept"))
    empty = F.lit(None).cast("array<struct<start:int,order:int,end:int,kind:string,kept:int>>")

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"), F.length(step["kept"]).alias("kept"))
        return F.struct(end.alias("at"), F.when(F.length(step["kept"]) >= rule.least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(
        "array<struct<start:int,order:int,end:int,kind:string,kept:int>>")).alias("spans"))
    return F.aggregate(steps, start, add, lambda state: state["spans"])


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = RULES, name: str = "secrets") -> DataFrame:
    """All columns of ``documents`` and ``name``: an array of (start, order, end, kind, kept) by start, then rule.

    ``start`` and ``end`` count characters from 0, the end exclusive; ``order`` is the
    rule's place in ``rules``.  Matches of one rule never overlap, those of
    different rules may.

    A null text holds no secret.  Rows with a null or repeated ``doc_id`` are each
    searched in full.  A column of that name is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for clause in query for some in clause for t in some})
    candidate, kinds = unused_name(documents, "candidate"), unused_name(documents, "kinds")
    found = written(candidates(trigram_index(documents, trigrams), rules)
                    .select(F.col("doc_id").alias(candidate), F.col("kinds").alias(kinds)), "secret-candidates")
    rows = documents.join(found, F.col("doc_id").eqNullSafe(F.col(candidate)), "left")
    text = F.col("text")
    spans = []
    for order, rule in enumerate(rules):
        searched = F.array_contains(kinds, rule.kind) if queries[rule.kind] else text.rlike(rule.pattern)
        spans.append(F.when(searched, _matches(text, rule, order)))
    every = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return rows.withColumn(name, every).drop(candidate, kinds)


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by ``secrets`` replaced by ``mask``."""
    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(secrets, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def without_secrets(documents: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """All documents and columns, with the secrets in ``text`` masked; ``n_chars``, if there, counts the new text."""
    secrets = unused_name(documents, "secrets")
    masked = find_secrets(documents, rules, secrets).withColumn("text", redact(F.col("text"), F.col(secrets)))
    if "n_chars" in documents.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return masked.select(*documents.columns)
