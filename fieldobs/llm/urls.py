"""URL filters: site rules first, and a logistic regression on hashed character n-grams for every other address."""

from __future__ import annotations

from importlib import resources

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldobs.llm.words import LOWER, UPPER

# Host and path prefix, and what they decide.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Made-up addresses on reserved domains, some told apart by their path only. A line: verdict, host, paths there.
EXAMPLES = "example_urls.txt"
NGRAM_SIZES = (3, 4)
FEATURES = 2**14


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both are empty for NULL or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)
    return urls.withColumns({"host": host, "path": F.regexp_extract(url, parts, 2)})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a parent domain of it and begins ``path``; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        found = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(found)
    return found


def _with_grams(df: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), "host", F.lit("|"), "path", F.lit("$"))
    df = df.withColumn("letters", F.split(text, ""))  # so that each n-gram takes the same time, wherever it stands

    def grams(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("letters") - n, F.lit(0)))
        return F.transform(starts, lambda i: F.concat_ws("", *(F.get("letters", i + k) for k in range(n))))

    return df.withColumn("grams", F.concat(*map(grams, NGRAM_SIZES))).drop("letters")


def read_examples(lines: str) -> list[tuple[str, float]]:
    """Addresses and labels (1 to block) from lines of a verdict, a host and paths on it."""
    rows = []
    for verdict, host, *paths in map(str.split, lines.splitlines()):
        rows += [(f"https://{host}{path}", float(verdict == "block")) for path in paths]
    return rows


def example_urls(spark: SparkSession) -> DataFrame:
    """The starting set of labelled addresses: ``url`` and ``label`` (1 to block)."""
    lines = resources.files(__package__).joinpath(EXAMPLES).read_text("utf-8")
    return spark.createDataFrame(read_examples(lines), "url string, label double")


def train_url_classifier(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``labelled`` (``url``, ``label`` of 1 to block and 0 to allow), a small table."""
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, model]).fit(_with_grams(with_host_and_path(labelled)).coalesce(1))


def judge_urls(pages: DataFrame, labelled: DataFrame, keep: list[str], rules: dict[str, str] | None = None) -> DataFrame:
    """``keep``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) for every row's ``url``.

    The longest fitting site rule decides; without one, the classifier does. An address without a host is judged
    by the classifier like any other; an empty table gives an empty result. Repeated rows are judged alike, each in its own row.
    """
    rules = SITE_RULES if rules is None else rules
    df = _with_grams(with_host_and_path(pages.select(F.struct(*keep).alias("_page"), "url")))
    df = train_url_classifier(labelled).transform(df.withColumn("rule", matching_rule(rules)))
    verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    for rule, decided in rules.items():
        verdict = F.when(F.col("rule") == rule, decided).otherwise(verdict)
    return df.select("_page.*", "host", "path", "rule", verdict.alias("verdict"))
