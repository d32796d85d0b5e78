"""URL filter: listed rules first, then a learned tree of path templates.

The path segments of each host form a tree. Level by level, a segment keeps its
name if it has enough labelled pages and they differ clearly from those of its
siblings; variable segments, and branches that are statistically alike, are
merged into one wildcard. This goes on as deep as any branch can still split. A finished template is rejected if its share of good
pages, smoothed by the share over all pages, is too low.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.storage import stored

LEVELS = 3  # down to here, paths of different depth always have different templates
MIN_LABELLED = 10
DIFFERENT = 1.96  # standard errors between two branches; more are needed among many
SMOOTHING = 10.0
MIN_PURITY = 0.5


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and the start of a path, such as ``example.org/es/``."""

    place: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        """Whether the url is on the rule's host or a subdomain, below the rule's path."""
        name, slash, start = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def longest_rule(rules: list[UrlRule], host: Column, path: Column) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits; both NULL if none does."""
    place = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        fits = rule.fits(host, path)
        place = F.when(fits, F.lit(rule.place)).otherwise(place)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return place, verdict


def shape(path: Column) -> Column:
    """The path with each number as ``#``, so that pages with numbered names count together."""
    return F.regexp_replace(path, r"\d+", "#")


def path_templates(urls: DataFrame, min_labelled: int = MIN_LABELLED) -> DataFrame:
    """The template of every (host, shape), with its numbers of pages, labelled and good pages.

    ``urls`` has ``host``, ``path`` and ``good`` (1 or 0, NULL if unlabelled).
    Segments with fewer than ``min_labelled`` labelled pages are never named.
    """
    counts = (F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    tree = (urls.groupBy("host", shape(F.col("path")).alias("shape"))
            .agg(F.count("*").alias("n"), F.count("good").alias("labelled"),
                 F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good"))
            .withColumn("template", F.lit("")))
    for level in count(1):
        tree = tree.withColumn("segment", F.get(F.split("shape", "/"), F.lit(level)))
        branches = tree.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(*counts)
        enough = F.col("labelled") >= min_labelled
        parents = branches.groupBy("host", "template").agg(
            *(F.sum(name).alias(f"all_{name}") for name in ("labelled", "good")), F.count_if(enough).alias("tested"))
        if level > LEVELS:
            # Pages that are all alike, or too few, can't split here or further down.
            parents = stored(parents.where(F.col("all_labelled") > min_labelled)
                             .where("all_good > 0 AND all_good < all_labelled"), f"open{level}")
            if parents.isEmpty():
                return tree.drop("segment")
            tree = tree.join(parents.select("host", "template", F.lit(True).alias("open")), ["host", "template"], "left")
        else:
            tree = tree.withColumn("open", F.lit(True))
        # The branch's share of good pages against that of its siblings.
        other = F.col("all_labelled") - F.col("labelled")
        pooled = F.col("all_good") / F.col("all_labelled")
        variance = pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / other)
        apart = F.col("good") / F.col("labelled") - (F.col("all_good") - F.col("good")) / other
        # The more branches are tested, the further some of them are apart by chance.
        least = DIFFERENT ** 2 + 2 * F.log(F.col("tested"))
        named = (branches.join(parents, ["host", "template"]).where(enough & (other > 0))
                 .where(apart * apart > least * variance)
                 .select("host", "template", "segment", F.col("segment").alias("name")))
        tree = tree.join(named, ["host", "template", "segment"], "left").withColumn(
            "template", F.when(F.col("segment").isNull() | F.col("open").isNull(), F.col("template"))
            .otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))).drop("segment", "name", "open")
        tree = stored(tree, f"tree{level}")


def rejected_shapes(tree: DataFrame, min_purity: float = MIN_PURITY, smoothing: float = SMOOTHING) -> DataFrame:
    """The (host, shape) pairs whose template has too low a smoothed share of good pages."""
    totals = tree.agg(F.sum("good"), F.sum("labelled")).first()
    usual = (totals[0] or 0.0) / totals[1] if totals[1] else 1.0
    purity = (F.sum("good") + smoothing * usual) / (F.sum("labelled") + smoothing)
    rejected = tree.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") < min_purity)
    return tree.join(rejected, ["host", "template"]).select("host", "shape", "template", "purity")


def judge_urls(urls: DataFrame, rules: list[UrlRule], min_purity: float = MIN_PURITY) -> DataFrame:
    """Every url with ``rule``, ``verdict`` (allow or block) and the ``template`` that rejects it.

    ``urls`` has ``host``, ``path`` and ``good`` as for ``path_templates`` and
    any other columns; earlier columns named as the results, ``_host`` or
    ``_shape`` are dropped.
    Empty hosts count as a host of their own. Without labels nothing but the
    rules blocks. Repeated rows are all judged alike.
    """
    urls = urls.drop("rule", "verdict", "template", "_host", "_shape")
    rejected = stored(rejected_shapes(path_templates(urls.select("host", "path", "good")), min_purity), "rejected")
    rejected = rejected.select(F.col("host").alias("_host"), F.col("shape").alias("_shape"), "template")
    place, verdict = longest_rule(rules, F.col("host"), F.col("path"))
    judged = urls.join(rejected, (F.col("host") == F.col("_host")) & (shape(F.col("path")) == F.col("_shape")), "left")
    learned = F.when(F.col("template").isNull(), "allow").otherwise("block")
    return judged.withColumns({"rule": place, "verdict": F.coalesce(verdict, learned)}).drop("_host", "_shape")
