"""Allowing or blocking pages by URL: listed rules first, then a trained model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that training reads at most, and slots that n-grams are hashed to.
TRAINING_URLS = 5000
SLOTS = 1 << 14
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def with_rule(pages: DataFrame, rules: list[Rule] | DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, and ``rule`` and ``rule_verdict`` of the longest rule that fits (or null).

    ``rules`` is a short list, or a table ``(host, path, verdict)`` of any
    size, whose rows with nulls are ignored.  Of rules of one length that with
    the longest host wins, then ``block``.
    """
    host, path = host_and_path()
    split = pages.withColumns({"host": host, "path": path})
    if isinstance(rules, DataFrame):
        return _joined_rule(split.drop("rule", "rule_verdict"), rules.select("host", "path", "verdict").dropna())
    longest_first = sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict), reverse=True)

    def first(value) -> Column:
        fits = lambda r: F.concat(F.lit("."), F.col("host")).endswith("." + r.host) & F.col("path").startswith(r.path)
        return F.coalesce(F.lit(None).cast("string"), *(F.when(fits(r), value(r)) for r in longest_first))

    return split.withColumns({"rule": first(lambda r: r.host + r.path), "rule_verdict": first(lambda r: r.verdict)})


def _joined_rule(split: DataFrame, rules: DataFrame) -> DataFrame:
    """``with_rule`` by equality joins: of the ends of each host, then of path starts as long as that host's rules have."""
    rules = rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path")).agg(F.max("verdict").alias("verdict"))
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    most = lengths.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("most")).first()["most"] or 1
    labels = F.split("host", r"\.")
    counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))
    ends = F.transform(counts, lambda n: F.array_join(F.slice(labels, -n, n), "."))
    hosts = split.select("host").distinct().withColumn("rule_host", F.explode(ends)).join(lengths, "rule_host")
    tried = split.select("host", "path").distinct().join(hosts, "host").withColumn("length", F.explode("lengths"))
    tried = tried.where(F.col("length") <= F.length("path")).withColumn("rule_path", F.substr("path", F.lit(1), F.col("length")))
    rule = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(rule), F.length("rule_host"))
    found = tried.join(rules, ["rule_host", "rule_path"]).groupBy("host", "path")
    best = found.agg(F.max_by(rule, rank).alias("rule"), F.max_by("verdict", rank).alias("rule_verdict"))
    return split.join(best, ["host", "path"], "left").select(*split.columns, "rule", "rule_verdict")


def _grams(part: str) -> Column:
    """All sequences of three to five characters of a column, marked with its name."""

    def of(chars: Column, size: int) -> Column:
        starts = F.slice(chars, 1, F.greatest(F.size(chars) - size + 1, F.lit(0)))
        return F.transform(starts, lambda c, i: F.concat(F.lit(part), c, *(F.get(chars, i + k) for k in range(1, size))))

    chars = F.split(F.concat(F.lit("^"), F.col(part), F.lit("$")), "")
    return F.transform(F.array(chars), lambda c: F.concat(*(of(c, size) for size in (3, 4, 5))))[0]


def _features(pages: DataFrame) -> DataFrame:
    """``pages`` with the vector ``_features`` of the n-grams of ``host`` and ``path``."""
    grams = pages.withColumn("_grams", F.concat(_grams("host"), _grams("path")))
    hashing = HashingTF(numFeatures=SLOTS, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(grams).drop("_grams")


def train(labelled: DataFrame) -> LogisticRegressionModel | str:
    """Learn from ``labelled`` ``(host, path, verdict)`` with the verdicts ``allow`` and ``block``.

    Reads up to ``TRAINING_URLS`` distinct rows, chosen by a hash.  If they
    have one verdict only, that is the model; without any it is ``allow``.
    """
    order = F.xxhash64("host", "path")
    rows = labelled.select("host", "path", "verdict").distinct().orderBy(order, "verdict").limit(TRAINING_URLS)
    rows = _features(rows).select("_features", (F.col("verdict") == "block").cast("double").alias("blocked")).cache()
    verdicts = [r["blocked"] for r in rows.select("blocked").distinct().collect()]
    if len(verdicts) < 2:
        return "block" if verdicts == [1.0] else "allow"
    model = LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=1e-3, maxIter=50).fit(rows)
    rows.unpersist()
    return model


def judge(pages: DataFrame, rules: list[Rule] | DataFrame, model: LogisticRegressionModel | str) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``: the rule's, or the model's where no rule fits.

    Null URLs and those without ``://`` have empty parts, fit no rule and get
    the model's verdict.  Columns of the same names are replaced.
    """
    found = with_rule(pages, rules)
    if isinstance(model, str):
        own = F.lit(model)
    else:
        columns = {"rawPredictionCol": "_raw", "probabilityCol": "_probability", "predictionCol": "_blocked"}
        found = model.copy({getattr(model, k): v for k, v in columns.items()}).transform(_features(found))
        own = F.when(vector_to_array("_probability")[1] > 0.5, "block").otherwise("allow")
    verdict = F.coalesce("rule_verdict", own)
    return found.withColumn("verdict", verdict).drop("rule_verdict", "_features", "_raw", "_probability", "_blocked")
