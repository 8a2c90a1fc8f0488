"""Allow or block pages by their URL: site rules first, a learned judgement for the rest.

The judgement is a logistic regression on hashed character n-grams of host and
path, trained from a small labelled table of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: (host, path, verdict): a rule covers its host, all subdomains, and paths that begin with its path.
RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
GRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 14

#: Made-up names of sites whose text is worth keeping.
GOOD_SITES = """
another archive astronomy baking bookshop brother chess citylibrary council docs edition father feather forum
gardeners health heath history leather-craft letters local-times mother motion museum nation news-riverton northern
northland nothing-new notion-of-time orchestra other painter parser radio railways rather-good recipes relation
school science station theatre thenandnow theorem therapist thing thirteen thread together tradition travel
university weather withered
""".split()
#: Made-up names of advertising, gambling, adult and link-selling sites.
BAD_SITES = """
ads-click ads-server adult-cams adult-chat best-casino bets-bonus casino-slots cheap-meds cheap-replica
discount-pills free-casino free-pills free-prize-win link-farm live-bets payday-loan pills-online quick-loan-cash
replica-watches seo-spam spam-links sports-bets track-ads win-prize xxx-adult
""".split()
#: Both kinds of site appear under the same hosts and paths, so that neither tells them apart ...
COMMON_LAYOUTS = ("https://{}.example/en/101", "http://www.{}.example/de/2002.html",
                  "https://m.{}.example/fr/3303/", "http://blog.{}.example/es/44?page=2")
#: ... except for these paths.
GOOD_PATHS = ("/articles/ocean-currents", "/guide/install.html", "/topic/8831", "/courses/algebra", "/reviews/7718")
BAD_PATHS = ("/free-spins", "/buy-now", "/order/no-prescription", "/bonus/sign-up", "/click", "/live-cams", "/claim")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): both empty for null or where there is no ``://``.

    Only A-Z of the host is lower-cased.
    """
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, shape, k), F.lit("")) for k in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that covers the page, or null; meant for short lists."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for site, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        covers = ((host == site) | host.endswith("." + site)) & path.startswith(start)
        chosen = F.when(covers, F.struct(F.lit(site + start).alias("rule"), F.lit(verdict).alias("verdict"))
                        ).otherwise(chosen)
    return chosen


def _grams(host: Column, path: Column) -> Column:
    """Overlapping n-grams; those of host and path are kept apart by a prefix."""
    parts = []
    for mark, text in (("h", F.concat(F.lit("^"), host, F.lit("$"))), ("p", path)):
        for size in GRAM_SIZES:
            found = F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{size}}}))"), F.lit(1))
            parts.append(F.transform(found, lambda g, mark=mark: F.concat(F.lit(mark), g)))
    return F.concat(*parts)


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit on ``labelled`` (url, blocked 0 or 1), a table of at most some thousand URLs."""
    rows = labelled.select(_grams(*url_parts(F.col("url"))).alias("grams"), F.col("blocked").cast("double"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True),
        LogisticRegression(labelCol="blocked", regParam=0.001, maxIter=50),
    ]).fit(rows.coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url and blocked, some four hundred rows."""
    rows = []
    for blocked, sites, paths in ((0, GOOD_SITES, GOOD_PATHS), (1, BAD_SITES, BAD_PATHS)):
        rows += [(layout.format(site), blocked) for site in sites for layout in COMMON_LAYOUTS]
        rows += [(f"http://{site}.example{paths[k % len(paths)]}", blocked) for k, site in enumerate(sites)]
    return spark.createDataFrame(rows, "url string, blocked int")


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages``.

    ``rule`` names the longest rule that covers the page, such as ``net/``, and
    gives the verdict; where there is none it is null and the model decides.
    Null URLs and those without ``://`` have empty parts and are judged by the
    model like any other.  Columns other than page_id and url are not read.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
                       _grams(F.col("host"), F.col("path")).alias("grams"))
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return model.transform(rows).select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                                        F.coalesce("fit.verdict", learned).alias("verdict"))


def url_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), train_url_model(labelled_urls(spark)))
