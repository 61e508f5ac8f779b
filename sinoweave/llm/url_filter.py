"""URL filter: host and path rules first, boosted trees on lexical features for the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .simhash import LOWER, UPPER

SAMPLE_ROWS = 20_000        # labelled URLs that training uses, about
SMOOTHING = 10.0            # URLs of average share added to each suffix
FEATURES = ["length", "host_length", "host_labels", "depth", "digits", "hyphens", "entropy", "parameters",
            "suffix_share", "site_share"]


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with the given one."""
    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(found, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """``struct(length, rule, verdict)`` of the longest rule that fits, else null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    nothing = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.greatest(nothing, nothing, *fits)


def _lexical(urls: DataFrame, url: str) -> DataFrame:
    """Features of the URL's characters, and its suffix (last host label) and site (last two)."""
    text = F.coalesce(F.col(url), F.lit(""))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    count = F.greatest(F.length(text), F.lit(1))
    letters = F.filter(F.split(text, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters),
                         lambda c: F.size(F.filter(letters, lambda x: x == c)) / count)
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(text).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda p: p != "")).cast("double"),
        "digits": F.length(F.regexp_replace(text, "[^0-9]", "")) / count,
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")).cast("double"),
        "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - p * F.log2(p)),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "&"))).cast("double"),
        "_suffix": F.substring_index(host, ".", -1),
        "_site": F.substring_index(host, ".", -2),
    })


class UrlModel:
    """Boosted trees with the blocked share of each suffix and site seen in training."""

    def __init__(self, trees: PipelineModel | None, share: float, suffixes: DataFrame | None,
                 sites: DataFrame | None):
        self.trees, self.share, self.suffixes, self.sites = trees, share, suffixes, sites

    def features(self, urls: DataFrame, url: str) -> DataFrame:
        """Lexical features with the shares joined on; unseen suffixes and sites get the overall share."""
        out = _lexical(urls, url).join(F.broadcast(self.suffixes), "_suffix", "left") \
            .join(F.broadcast(self.sites), "_site", "left")
        return out.fillna(self.share, ["suffix_share", "site_share"]).drop("_suffix", "_site")

    def blocked(self, urls: DataFrame, url: str = "url") -> DataFrame:
        """Add ``block_score double``, the probability that the URL should be blocked."""
        kept = [c for c in urls.columns if c != "block_score"]
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.share))
        packed = urls.select(F.struct(*kept).alias("_row"), F.col(url).alias("_url"))
        scored = self.trees.transform(self.features(packed, "_url"))
        return scored.select("_row.*", vector_to_array("probability")[1].alias("block_score"))


def train_url_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = 10,
                    depth: int = 4, seed: int = 7) -> UrlModel:
    """Fit on ``url string, blocked int`` rows; null URLs and labels are left out.

    About ``sample_rows`` distinct rows, drawn by a hash of the URL, train the trees. The sample bounds the tables of suffix and site
    shares too, so these may be sent to every task. With fewer than two
    labels among the rows there is nothing to learn: every URL gets the share of blocked rows (0 if there are none).
    """
    known = labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna().distinct()
    total, share = known.agg(F.count("*"), F.avg("blocked")).first()
    if not share or share == 1:
        return UrlModel(None, share or 0.0, None, None)
    limit = int(min(1.0, sample_rows / total) * (1 << 30))
    sample = _lexical(known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) <= limit), "url").cache()

    def shares(key: str, name: str) -> DataFrame:
        rows = sample.groupBy(key).agg(((F.sum("blocked") + SMOOTHING * share)
                                        / (F.count("*") + SMOOTHING)).alias(name)).toPandas()
        return sample.sparkSession.createDataFrame(rows)

    model = UrlModel(None, share, shares("_suffix", "suffix_share"), shares("_site", "site_share"))
    rows = model.features(sample.select("url", "blocked"), "url")
    stages = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
              GBTClassifier(labelCol="blocked", maxIter=rounds, maxDepth=depth, seed=seed)]
    model.trees = Pipeline(stages=stages).fit(rows)
    sample.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS,
               url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    The longest fitting rule decides; ``rule`` is its host and path. URLs that no rule fits have a null ``rule`` and
    are judged by trees trained on the URLs that rules decided: ``block`` from a probability of one half on, else
    ``allow``. A null URL, and one without ``://``, has empty host and path and is judged by the trees.
    Columns of these names are replaced.
    """
    own = pages.drop("host", "path", "rule", "verdict")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    ruled = own.withColumn("_rule", longest_rule(rules, host, path))
    labelled = ruled.where("_rule is not null").select(
        F.col(url).alias("url"), (F.col("_rule.verdict") == "block").cast("int").alias("blocked"))
    scored = train_url_model(labelled, sample_rows).blocked(ruled, url)
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(*own.columns, host.alias("host"), path.alias("path"),
                         F.col("_rule.rule").alias("rule"),
                         F.coalesce("_rule.verdict", learned).alias("verdict"))
