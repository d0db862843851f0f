"""A URL filter from two character language models.

URLs that an editor's rules accept or reject train one smoothed variable-order
Markov model each.  A URL that no rule covers is judged by the difference of
its log-likelihoods under both models, divided by its length; the threshold is
calibrated on labelled URLs held out of the training.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportlens.llm.text import packed
from reportlens.session import run_dir, write_table

#: Host suffix and path prefix, and whether URLs below them are wanted.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Characters as the models see them: digits are one, all others not listed another.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-_?=&%#~$"
ORDER = 4
#: Contexts rarer than this share of all characters are left to shorter ones.
MIN_SHARE = 1 / 20_000
PRIOR = 2.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    fits = [F.lit(None).cast("struct<length:int,rule:string,verdict:string>")] * 2
    for rule, verdict in rules:
        name, slash, start = rule.partition("/")
        below = (host == name) | F.endswith(host, F.lit(f".{name}"))
        found = F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")
        )
        fits.append(F.when(below & F.startswith(path, F.lit(slash + start)), found))
    return F.greatest(*fits)


def _symbols(url: Column) -> Column:
    """The URL behind its scheme in the models' alphabet, with an end mark."""
    rest = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)://(.*)$", 1))
    digits = F.regexp_replace(rest, r"[0-9]", "0")
    return F.concat(F.regexp_replace(digits, r"[^a-z0./\-_?=&%#]", "~"), F.lit("$"))


def _positions(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character: ``symbol`` and the up to ORDER characters before it."""
    padded = F.concat(F.lit("^" * ORDER), F.col("symbols"))
    at = F.explode(F.sequence(F.lit(1), F.length("symbols"))).alias("at")
    return urls.select(*keep, padded.alias("padded"), at).select(
        *keep,
        F.substring("padded", F.col("at"), F.lit(ORDER)).alias("before"),
        F.substring("padded", F.col("at") + ORDER, F.lit(1)).alias("symbol"),
    )


def _contexts() -> Column:
    """The context of a character at every order from 0 to ORDER."""
    return F.array(*(F.right(F.col("before"), F.lit(k)) if k else F.lit("") for k in range(ORDER + 1)))


def train(labelled: DataFrame) -> DataFrame:
    """The log-likelihood ratio of every symbol in every context kept.

    ``labelled`` has ``symbols`` and the boolean ``accepted``.  Each order's
    probabilities are smoothed by those of the next shorter context.  A kept
    context holds at least MIN_SHARE of all characters, so the model has at
    most ``1 / MIN_SHARE`` contexts of each length however many URLs it learns
    from.
    """
    wanted = F.col("accepted")
    counted = (
        _positions(labelled, "accepted")
        .groupBy("before", "symbol")
        .agg(F.count_if(wanted).alias("yes"), F.count_if(~wanted).alias("no"))
        .select(F.explode(_contexts()).alias("context"), "symbol", "yes", "no")
        .groupBy("context", "symbol")
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    )
    entry = F.struct("symbol", "yes", "no")
    contexts = write_table(
        counted.groupBy("context").agg(
            F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.collect_list(entry).alias("seen")
        ),
        f"{run_dir(labelled.sparkSession, 'url_model')}/contexts",
    )
    seen_in_all = contexts.filter(F.col("context") == "").select(F.col("yes") + F.col("no")).first()
    least = (seen_in_all[0] if seen_in_all else 0) * MIN_SHARE
    kept = contexts.filter(F.col("yes") + F.col("no") >= least)

    def smoothed(label: str, shorter: Column) -> Column:
        """Probabilities of the whole alphabet given the context, in its order."""
        return F.transform(
            F.array(*map(F.lit, ALPHABET)),
            lambda symbol, i: (
                F.coalesce(
                    F.try_element_at(
                        F.filter("seen", lambda e: e["symbol"] == symbol), F.lit(1)
                    )[label],
                    F.lit(0),
                )
                + PRIOR * F.get(shorter, i)
            )
            / (F.col(label) + PRIOR),
        )

    even = F.array_repeat(F.lit(1 / len(ALPHABET)), len(ALPHABET))
    level = kept.filter(F.col("context") == "").select(
        "context", smoothed("yes", even).alias("p_yes"), smoothed("no", even).alias("p_no")
    )
    levels = [level]
    for order in range(1, ORDER + 1):
        shorter = level.select(
            F.col("context").alias("tail"), F.col("p_yes").alias("q_yes"), F.col("p_no").alias("q_no")
        )
        level = (
            kept.filter(F.length("context") == order)
            .join(F.broadcast(shorter), F.expr("substring(context, 2)") == F.col("tail"))
            .select(
                "context",
                smoothed("yes", F.col("q_yes")).alias("p_yes"),
                smoothed("no", F.col("q_no")).alias("p_no"),
            )
        )
        levels.append(level)
    ratio = F.zip_with("p_yes", "p_no", lambda yes, no: F.log10(yes / no))
    return reduce(DataFrame.unionAll, levels).select("context", ratio.alias("ratios"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Per distinct ``symbols`` the mean log-likelihood ratio of its characters.

    Each character counts with its ratio in the longest context the model has.
    The model is broadcast, one order at a time: ``train`` bounds its size.
    """
    placed = _positions(urls.select("symbols").distinct(), "symbols")
    ratios = []
    for order in range(ORDER, -1, -1):
        known = model.filter(F.length("context") == order).select(
            F.col("context").alias(f"context_{order}"), F.col("ratios").alias(f"ratios_{order}")
        )
        before = F.substring("before", ORDER + 1 - order, order)
        placed = placed.join(F.broadcast(known), before == F.col(f"context_{order}"), "left")
        ratios.append(F.col(f"ratios_{order}"))
    at = F.instr(F.lit(ALPHABET), F.col("symbol")) - 1
    ratio = F.coalesce(F.get(F.coalesce(*ratios), at), F.lit(0.0))
    return placed.groupBy("symbols").agg(F.avg(ratio).alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score that best parts accepted from rejected URLs.

    Maximises the sum of both groups' rates of right verdicts over scores in
    steps of a hundredth.  0 when one of the groups is missing.
    """
    step = F.greatest(F.least(F.round(F.col("score") * 100), F.lit(1000.0)), F.lit(-1000.0))
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    upto = Window.orderBy("step")
    every = Window.partitionBy()
    right = F.try_divide(F.sum("no").over(upto), F.sum("no").over(every)) - F.try_divide(
        F.sum("yes").over(upto), F.sum("yes").over(every)
    )
    best = steps.select("step", right.alias("right")).filter("right is not null")
    found = best.orderBy(F.desc("right"), "step").first()
    return (found["step"] + 0.5) / 100 if found else 0.0


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Pages packed in ``row`` with ``host``, ``path``, ``rule``, ``score`` and ``verdict``.

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and is scored as an empty text.  ``score`` is null where a rule decides.
    Repeated URLs are scored once; when no rule fits any URL, the models know
    nothing and every URL scores 0 and is allowed.
    """
    url = F.col("url")
    found = packed(
        pages, host=url_host(url), path=url_path(url), symbols=_symbols(url)
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = found.filter(F.col("found").isNotNull()).select(
        "symbols", (F.col("found.verdict") == "allow").alias("accepted")
    )
    held_out = F.pmod(F.xxhash64("symbols"), F.lit(5)) == 0
    folder = run_dir(pages.sparkSession, "url_filter")
    model = write_table(train(labelled.filter(~held_out)), f"{folder}/model")
    scores = write_table(score(found.filter(F.col("found").isNull() | held_out), model), f"{folder}/scores")
    threshold = calibrate(labelled.filter(held_out).join(scores, "symbols"))
    scored = F.when(F.col("found").isNull(), F.coalesce("score", F.lit(0.0)))
    judged = F.when(scored >= threshold, "allow").otherwise("block")
    return found.join(scores, "symbols", "left").select(
        "row",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        scored.alias("score"),
        F.coalesce("found.verdict", judged).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page of ``pages`` is wanted by its URL, and the rule that says so, if any."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("row.page_id", "host", "path", "rule", "verdict", "score")
