"""URL filters: allow and block rules, then logistic regression on hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hashed cells for the n-grams of each length and part.
CELLS = 1 << 12
LENGTHS = [3, 4, 5]

#: Words that junk addresses are made of, by kind, to start a filter with.
BLOCKED_WORDS = {
    "gambling": "baccarat bets betting bingo blackjack bookmaker casino gamble jackpot lottery poker "
                "roulette slots sportsbook wager",
    "adult": "adult camgirls dating-sex erotic escort fetish hookup milf naked nude porn sexy striptease "
             "webcam-girls xxx",
    "pharmacy": "diet-pills drugstore meds no-prescription painkillers pharma pills rx-online steroids "
                "supplements tablets viagra weight-loss",
    "advertising": "ad-server adclick ads affiliate banners clickbait clicks doubleclick impressions "
                   "popads popunder popups redirect sponsored tracker tracking traffic-exchange",
    "spam": "backlinks buy-followers bulk-mail doorway free-likes link-exchange linkfarm mass-mailer "
            "seo-links spam spamming unsolicited",
    "money": "binary-options cash-advance crypto-doubler debt-relief fast-cash forex-signals "
             "get-rich loans money-fast payday quick-money",
    "piracy": "crack cracked cracks full-download keygen nulled pirated serials torrents warez",
    "fakes": "cheap-watches counterfeit discount-handbags fake-id fakes imitation knock-off outlet-sale "
             "replica replicas"}
#: Words of ordinary addresses.
ALLOWED_WORDS = """academy advice airport animals archive art astronomy atlas audio baker bakery beach
bicycle biology birds books boats bridge calendar camera castle cathedral chemistry children choir
cinema city classics clinic club coast coffee college concert cooking council craft culture daily
dance dentist design dictionary doctors download economics education energy engineering events family
farm farmers fashion festival film fishing flowers football forest forum freedom furniture gallery
garden geology glass government guide harbour harvest health hiking history holiday hospital hotel
house insurance island journal journey justice kids kitchen lake language law learning letters
library living lyceum magazine maps market mathematics meadow medicine meeting mountain museum music
nature news ocean orchard orchestra painting paper parents park parliament pharmacology philosophy
photo physics piano pictures plants poetry postcards pottery press programming quilt radio railway
reading recipes research restaurant river road running sailing school science shop singing society
software space sports stadium station stories street studio summer swimming teachers tea theatre
thinking tickets tours tradition train travel university valley video village walking water weather
wedding wiki wildlife wine winter women wood workshop yoga youth""".split()
#: Share of the web's addresses that junk is taken to make up.
JUNK_SHARE = 0.35


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts as given."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, lower-cased in A-Z, and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def starter_labels(spark: SparkSession, without: str | None = None) -> DataFrame:
    """A small labelled table ``(url, blocked)`` of made-up addresses: each word in some forms.

    ``without`` leaves out a kind of junk, to see how well a filter takes to what it never met.
    """
    blocked = [word for kind, listed in BLOCKED_WORDS.items() if kind != without
               for word in listed.split()]
    word = F.explode(F.array(*[F.struct(F.lit(word).alias("word"), F.lit(label).alias("blocked"))
                               for listed, label in ((blocked, 1.0), (ALLOWED_WORDS, 0.0))
                               for word in listed]))
    forms = [("https://www.", ".example.com/en/", "?page=2"), ("http://", ".example.org/de/", ".html"),
             ("https://m.", ".example.net/fr/", "/"), ("http://blog.", ".example.com/es/", "#top"),
             ("http://best-", ".example.net/en/", ""), ("https://", "-online.example.com/fr/", ""),
             ("http://my", "24.example.org/es/", ""), ("https://the-", "-site.example.com/de/", "")]
    number = F.abs(F.xxhash64("word")) % 9000
    urls = [F.concat(F.lit(a), "word", F.lit(b), (number + i).cast("string"), F.lit(c))
            for i, (a, b, c) in enumerate(forms)]
    return (spark.range(0, 1, 1, 1).select(word.alias("w")).select("w.*")
            .select(F.explode(F.array(*urls)).alias("url"), "blocked"))


def fit_url_filter(labelled: DataFrame, junk_share: float = JUNK_SHARE) -> PipelineModel:
    """Train on a small table ``(url, blocked)``, with ``blocked`` 1 or 0; null rows teach nothing.

    Rows are weighted as if junk made up ``junk_share`` of them, whatever its part in the table.
    """
    stages, columns = [], []
    for part in ("host", "path"):
        for n in LENGTHS:
            columns.append(f"{part}{n}_cells")
            stages += [NGram(n=n, inputCol=f"{part}_chars", outputCol=f"{part}{n}"),
                       HashingTF(numFeatures=CELLS, binary=True, inputCol=f"{part}{n}",
                                 outputCol=columns[-1])]
    stages += [VectorAssembler(inputCols=columns, outputCol="features"),
               LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.005, maxIter=40)]
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    junk = rows.agg(F.avg("blocked")).first()[0] or 0.0
    weight = F.lit(1.0) if junk in (0, 1) else F.when(
        F.col("blocked") == 1, junk_share / junk).otherwise((1 - junk_share) / (1 - junk))
    return Pipeline(stages=stages).fit(
        rows.select(*_characters(F.col("url")), "blocked", weight.alias("weight")))


def filter_urls(pages: DataFrame, rules: list[Rule], model: PipelineModel) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_chance`` of ``url``.

    The longest rule that fits decides; where none does, the model blocks from a chance of one
    half.  A null URL, or one without ``://``, has an empty host and path, fits no rule and
    gets the model's verdict on an empty address.  Columns of these names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "blocked_chance"]
    kept = F.struct(*[pages[c] for c in pages.columns if c not in added]).alias("row")
    host, path = url_parts(pages["url"])
    rows = pages.select(kept, host.alias("host"), path.alias("path"), *_characters(pages["url"]))
    fitting = [F.when(((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host))
                      & F.col("path").startswith(rule.path),
                      F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")))
               for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text))]
    decided = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")
    chance = vector_to_array("probability")[1]
    learned = F.when(chance >= 0.5, "block").otherwise("allow")
    return (model.transform(rows).withColumn("decided", decided)
            .select("row.*", "host", "path", F.col("decided.rule").alias("rule"),
                    F.coalesce("decided.verdict", learned).alias("verdict"),
                    chance.alias("blocked_chance")))


def _characters(url: Column) -> list[Column]:
    """Host and path as lists of characters, with marks at their ends."""
    return [F.split(F.concat(F.lit("^"), F.lower(part), F.lit("$")), "").alias(f"{name}_chars")
            for name, part in zip(("host", "path"), url_parts(url))]
