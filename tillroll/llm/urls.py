"""Judge page addresses by rules, and by character models of what the rules accept and reject."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.storage import materialize


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains where the path starts with ``path``; ``verdict`` is allow or block."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\u0002", "\u0003"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def longest_rule(rules: tuple[Rule, ...], field: str) -> Column:
    """``field`` (text or verdict) of the longest rule that fits the columns host and path; null if none does."""

    def fits(rule: Rule) -> Column:
        own = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        return own & F.col("path").startswith(rule.path)

    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    return F.coalesce(*[F.when(fits(r), F.lit(getattr(r, field))) for r in ordered], F.lit(None).cast("string"))


def _grams(addresses: DataFrame, size: int) -> DataFrame:
    """Each character of each address with the ``size`` - 1 characters before it."""
    line = F.concat(F.lit(_START * (size - 1)), "host", "path", F.lit(_END))
    last = F.char_length(line) - (size - 1)
    return addresses.select("host", "path", "learned", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(line, i, F.lit(size)))).alias("gram"))


def character_ratios(grams: DataFrame, size: int, weight: float) -> DataFrame:
    """Per character with its context, log P(accepted) - log P(rejected) of two smoothed variable-order models.

    The estimate for a context of n characters is its own relative frequency,
    mixed with the estimate for n - 1 characters, which counts as ``weight``
    observations.  A context that was never seen falls back to the shorter one.
    """
    seen = grams.groupBy("gram").agg(*[F.count(F.when(F.col("learned") == v, 1)).alias(v) for v in ("allow", "block")])
    table = seen.select("gram", *[F.lit(1 / 256).alias(f"p_{v}") for v in ("allow", "block")])
    for length in range(1, size + 1):
        ending = F.substring("gram", size - length + 1, length)
        context = F.substring("gram", size - length + 1, length - 1)
        hits = seen.groupBy(ending.alias("ending")).agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        totals = seen.groupBy(context.alias("context")).agg(F.sum("allow").alias("t_allow"), F.sum("block").alias("t_block"))
        mixed = [((F.col(f"n_{v}") + weight * F.col(f"p_{v}")) / (F.col(f"t_{v}") + weight)).alias(f"p_{v}") for v in ("allow", "block")]
        table = table.withColumns({"ending": ending, "context": context}).join(hits, "ending").join(totals, "context").select("gram", *mixed)
    return table.select("gram", (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))


def score_addresses(addresses: DataFrame, size: int = 5, weight: float = 4.0, salts: int = 16) -> DataFrame:
    """Mean log-likelihood ratio per character of each distinct host and path: ``host``, ``path``, ``learned``, ``score``.

    ``learned`` is the verdict the models learn from, null for addresses that
    are only scored.  Some characters stand in every address ("https" hosts,
    common endings), so the rows of each are spread over ``salts`` keys.
    """
    grams = _grams(addresses.distinct(), size)
    ratios = character_ratios(grams, size, weight).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salted = grams.withColumn("salt", F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int"))
    return salted.join(ratios, ["gram", "salt"]).groupBy("host", "path", "learned").agg(F.avg("ratio").alias("score"))


def middle_score(scores: DataFrame) -> Column:
    """The score half-way between the medians of accepted and rejected addresses; zero if one kind is missing."""
    medians = [F.percentile_approx(F.when(F.col("learned") == v, F.col("score")), 0.5) for v in ("allow", "block")]
    return scores.agg(F.coalesce(reduce(lambda a, b: (a + b) / 2, medians), F.lit(0.0))).scalar()


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block).

    The longest fitting rule decides.  Where none fits, two character models,
    learned from every address that a rule accepts or rejects, are compared:
    an address whose mean log-likelihood ratio is below the calibrated middle
    is blocked.  A null url or one without ``://`` has an empty host and path
    and is judged by the models like any other.  Repeated addresses are
    learned and scored once.  Other columns of ``pages`` are not read.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    addresses = parts.select("host", "path", longest_rule(rules, "verdict").alias("learned"))
    scores = materialize(score_addresses(addresses), "url-scores")
    own = F.when(F.col("score") >= middle_score(scores), "allow").otherwise("block")
    judged = scores.select("host", "path", F.coalesce("learned", own).alias("verdict"))
    return parts.join(judged, ["host", "path"]).select("page_id", "host", "path", longest_rule(rules, "text").alias("rule"), "verdict")
