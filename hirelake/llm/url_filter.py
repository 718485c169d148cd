"""Judge URLs by rules first, and by a boosted-tree classifier where none fits.

A rule is a host and the opening of a path; it fits the host, its subdomains
and every path that begins so, and the longest rule wins. The URLs that rules
decide serve as labels: gradient-boosted trees learn from them what allowed
and blocked URLs look like, by lexical features only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import written
from hirelake.sources.inputs import read_input

RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

# The trees are fitted on at most so many of the distinct URLs that rules decide,
# taken in the order of a hash. Statistics per suffix and section come from all.
SAMPLE_URLS = 20_000

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_rate", "section_rate"]


def url_host(url: Column) -> Column:
    """What follows the first ://, up to a slash, ? or #, A-Z in lower case;
    empty without :// or URL."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, or NULL. Rules are a
    policy of at most some hundreds, so they are part of the expression."""
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, opening = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + opening)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def _sited(urls: DataFrame) -> DataFrame:
    """Add the last part of the host and the first of the path."""
    return urls.withColumns(
        {"suffix": F.substring_index("host", ".", -1), "section": F.split_part("path", F.lit("/"), F.lit(2))}
    )


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that a URL has by itself."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)

    def share(total: Column, char: Column) -> Column:
        p = (length - F.length(F.replace(url, char, F.lit("")))) / length
        return total - p * F.log2(p)

    chars = F.array_distinct(F.filter(F.split(url, ""), lambda c: c != ""))
    return urls.withColumns(
        {
            "length": length.cast("double"),
            "depth": F.regexp_count("path", F.lit("/")).cast("double"),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
            "entropy": F.aggregate(chars, F.lit(0.0), share),
            "parameters": F.regexp_count(url, F.lit("[?&][^?&#=]+=")).cast("double"),
        }
    )


def _rates(labelled: DataFrame, key: str, overall: float) -> DataFrame:
    """Share of blocked URLs per value of key, drawn to the overall share."""
    rate = (F.sum("label") + 10 * overall) / (F.count("*") + 10)
    return labelled.groupBy(key).agg(rate.alias(f"{key}_rate"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to a table with `url`.

    NULL URLs and those without :// have an empty host and path, fit no rule
    and are judged like others. Where the rules decide no URL, all are
    allowed; where they decide all in one way, so does the classifier.
    Columns that already have one of the new names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parsed.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))

    label = (F.col("_rule.verdict") == "block").cast("double").alias("label")
    labelled = _sited(judged.filter("_rule IS NOT NULL").select("url", "host", "path", label))
    count, overall = labelled.agg(F.count("*"), F.avg("label")).first()

    if count == 0 or overall in (0.0, 1.0):
        guess = judged.withColumn("_guess", F.lit("block" if overall else "allow"))
    else:
        # Written, so that Spark knows their sizes and can split a frequent suffix.
        suffixes, sections = (written(_rates(labelled, k, overall), f"{k}_rates") for k in ("suffix", "section"))
        sample = labelled.distinct().orderBy(F.xxhash64("url"), "url").limit(SAMPLE_URLS)

        def featured(urls: DataFrame) -> DataFrame:
            urls = _lexical(urls).join(suffixes, "suffix", "left").join(sections, "section", "left")
            return assembler.transform(urls.fillna(overall, ["suffix_rate", "section_rate"]))

        assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
        trees = GBTClassifier(
            featuresCol="_features", predictionCol="_block", maxIter=20, maxDepth=4, seed=7, checkpointInterval=-1
        )
        model = trees.fit(written(featured(sample).select("_features", "label").coalesce(4), "url_features"))
        own = judged.select(F.struct(*judged.columns).alias("_page"), "url", "host", "path")
        guess = model.transform(featured(_sited(own)))
        guess = guess.select("_page.*", F.when(F.col("_block") == 1, "block").otherwise("allow").alias("_guess"))
    return guess.select(
        *kept, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", "_guess").alias("verdict")
    )


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(read_input(spark, base_dir, "pages", ["page_id", "url"])).drop("url")
