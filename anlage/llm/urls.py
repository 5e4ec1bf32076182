"""URL filter: rules first, then the ratio of two character models.

Two variable-order Markov models give the chance of a URL's next character after
up to ``ORDER`` earlier ones, one learned from accepted URLs and one from
rejected ones. Each order is smoothed with the next lower one by its number of
different continuations (Witten-Bell). The difference of the two log-likelihoods
per character is compared with a limit that is calibrated on a held-back eighth.

The models are Spark tables with a row for every character sequence, however
rare, and URLs are scored by a join with them. So the models grow with the input.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anlage.operators.keys import stage_table

ORDER = 5
#: Log-likelihood differences are added as whole multiples of 1 / UNIT, so their order doesn't matter.
UNIT = 1 << 32
_START, _END = "\x02", "\x03"
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z
    lower-cased; empty for null and for URLs without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1), _A_TO_Z, _A_TO_Z.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``: verdict) that fits, else null. A
    rule fits its host and all subdomains where the path begins with its path."""
    if not rules:
        return F.lit(None).cast("string")
    parts = [(rule, *rule.partition("/")[::2]) for rule in sorted(rules, key=len, reverse=True)]
    known = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(h).alias("host"), F.lit(f"/{p}").alias("path")) for r, h, p in parts))
    fits = F.filter(known, lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]))
    return F.get(fits, F.lit(0))["rule"]


def _spans(address: str) -> list[str]:
    """Every character of an address, and its end, with the ``ORDER`` before it."""
    text = f"{_START * ORDER}{address}{_END}"
    return [text[k : k + ORDER + 1] for k in range(len(address) + 1)]


def _sequences(addresses: DataFrame) -> DataFrame:
    """text, good and bad: how often each character with each of its contexts
    comes in accepted and in rejected examples. Those of other addresses have 0."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = (Counter(), Counter(), Counter())
            for address, kind, n in zip(frame["address"], frame["kind"], frame["n"]):
                counts = spans[kind]
                for span in _spans(address):
                    counts[span] += n
            found = defaultdict(lambda: [0, 0, 0])
            for kind, counts in enumerate(spans):
                for span, n in counts.items():
                    for begin in range(ORDER + 1):
                        found[span[begin:]][kind] += n
            yield pd.DataFrame({"text": list(found), "good": [n[1] for n in found.values()], "bad": [n[2] for n in found.values()]})

    return addresses.select("address", "kind", "n").mapInPandas(count, "text string, good long, bad long").groupBy("text").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def _differences(sequences: DataFrame) -> DataFrame:
    """span and difference: how much likelier, as a logarithm in 1 / UNIT, the last
    character of each longest sequence is in accepted than in rejected URLs."""
    size = F.length("text")
    context = Window.partitionBy(F.expr("left(text, length(text) - 1)"), size)
    # before the start there is nothing to learn: such contexts leave all to the shorter one
    learned = ~F.col("text").startswith(_START * 2)
    parts = {}
    for name in ("good", "bad"):
        kinds = F.count_if(F.col(name) > 0).over(context)
        total = F.sum(name).over(context) + kinds
        known = learned & (total > 0)
        parts[f"{name}_own"] = F.when(known, F.col(name) / total).otherwise(0.0)
        parts[f"{name}_rest"] = F.when(known, kinds / total).otherwise(1.0)
    parts = stage_table(sequences.select("text", size.alias("size"), *(c.alias(k) for k, c in parts.items())), "url-sequences")

    chances = None
    for length in range(1, ORDER + 2):
        level = parts.where(F.col("size") == length)
        if chances is None:
            level = level.withColumns({"good": F.lit(1 / 256), "bad": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.substring("text", 2, ORDER)).join(chances.withColumnRenamed("text", "shorter"), "shorter")
        chances = level.select("text", *(F.expr(f"{k}_own + {k}_rest * {k}").alias(k) for k in ("good", "bad")))
    return chances.select(F.col("text").alias("span"), F.round((F.log("good") - F.log("bad")) * UNIT).cast("long").alias("difference"))


def ratios(addresses: DataFrame) -> DataFrame:
    """address_key and ratio, the log-likelihood difference per character, of all
    ``addresses``: distinct address with address_key, n (its rows) and kind (1 for
    accepted examples, 2 for rejected ones, 0 for those not to learn from)."""

    def spans(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # one row for each span of a batch, so spans that all URLs share are few rows in the join
        for frame in frames:
            keys = defaultdict(list)
            for key, address in zip(frame["address_key"], frame["address"]):
                for span in _spans(address):
                    keys[span].append(key)
            yield pd.DataFrame({"span": list(keys), "keys": list(keys.values())})

    held = addresses.select("address_key", "address").mapInPandas(spans, "span string, keys array<long>")
    terms = held.join(_differences(_sequences(addresses)), "span").select(F.explode("keys").alias("address_key"), "difference")
    return terms.groupBy("address_key").agg((F.sum("difference") / UNIT / F.count("difference")).alias("ratio"))


def best_limit(examples: DataFrame) -> float:
    """The ratio that parts accepted from rejected ``examples`` (accepted, ratio,
    n rows) best, in steps of 1/100; 0 where a class is missing."""
    steps = F.round(F.col("ratio") * 100).cast("long").alias("step")
    table = examples.groupBy(steps).agg(F.sum(F.col("accepted").cast("int") * F.col("n")).alias("good"), F.sum("n").alias("n")).toPandas()
    if not len(table) or not 0 < table["good"].sum() < table["n"].sum():
        return 0.0
    table = table.sort_values("step", ignore_index=True)
    bad = table["n"] - table["good"]
    right = (bad.cumsum() - bad) / bad.sum() + table["good"][::-1].cumsum()[::-1] / table["good"].sum()
    best = int(right.idxmax())
    return float(table["step"][max(best - 1, 0)] + table["step"][best]) / 200


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with host, path, rule, verdict and ratio for its ``url``.

    ``rules`` map ``host/path`` to ``allow`` or ``block`` and decide where they
    fit. They also supply the examples from which the two models learn to judge
    all other URLs, by the whole URL with its query. Null URLs are judged as empty
    ones. Columns of ``pages`` with the same names are replaced.
    """
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.expr("cast(map() as map<string,string>)")
    ruled = verdicts[F.col("rule")]
    parts = parts.withColumns({"_ruled": ruled, "_address": F.coalesce("url", F.lit(""))}).withColumn("_key", F.xxhash64("_address"))
    # the same address always has the same rule
    known = parts.groupBy(F.col("_key").alias("address_key"), F.col("_address").alias("address")).agg(F.first("_ruled").alias("ruled"), F.count("_key").alias("n"))
    back = F.pmod("address_key", F.lit(8)) == 0
    kind = F.when(back | F.col("ruled").isNull(), 0).when(F.col("ruled") == "allow", 1).otherwise(2)
    known = stage_table(known.withColumns({"back": back, "kind": kind}), "url-addresses")
    scores = stage_table(ratios(known), "url-ratios")
    held_back = known.where("back and ruled is not null").join(scores, "address_key")
    limit = best_limit(held_back.select((F.col("ruled") == "allow").alias("accepted"), "ratio", "n"))
    scored = parts.drop("ratio").join(scores.withColumnRenamed("address_key", "_key"), "_key")
    verdict = F.coalesce("_ruled", F.when(F.col("ratio") >= limit, "allow").otherwise("block"))
    return scored.withColumn("verdict", verdict).drop("_key", "_address", "_ruled")
