"""Quality rules whose limits adapt to each language and source.

Fixed cutoffs fit one kind of text. Here every document is measured, the measures'
quartiles are sketched per (language, source) with mergeable quantile summaries,
and a document is rejected when one of its shares lies far above what is usual for
its own group. Everything runs as built-in column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import WORD, stored, whole_text, words_of

SYMBOLS = r"[^#*$%&|<>]+"
GRAM = 5

# Shares judged against the group, each with the least distance above the upper
# quartile that counts as unusual (groups of near-equal texts have no spread).
SLACK = {"symbol_share": 0.05, "repeat_share": 0.05, "dup_line_share": 0.5, "upper_share": 0.3}


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns) and ``measures``.

    Words repeated in five-word windows are found by sorting the hashes of a
    document's own windows, so the work grows with the text and nothing is shuffled.
    """
    rows = docs.select(F.struct("*").alias("doc"), whole_text(text).alias("text"))
    rows = rows.select(
        "doc",
        "text",
        words_of("text").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    rows = rows.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.size("hashes") - GRAM
    grams = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(GRAM)])
    )
    rows = rows.withColumn("grams", F.when(last >= 0, grams)).drop("hashes")
    # Most texts repeat no window; only the others are sorted.
    ordered = F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), ordered))
    twice = F.filter(
        "ordered",
        lambda x, i: F.coalesce(F.get("ordered", i - 1)["g"] == x["g"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["g"] == x["g"], F.lit(False)),
    )
    rows = rows.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("grams", "ordered")
    covered = F.aggregate(
        F.transform("starts", lambda s, i: F.least(F.lit(GRAM), F.coalesce(F.get("starts", i + 1) - s, F.lit(GRAM)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    rows = rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return rows.select(
        "doc",
        F.struct(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            share("n_symbols", "word_chars").alias("symbol_share"),
            share("n_repeat_words", "n_words").alias("repeat_share"),
            share("n_dup_lines", "n_lines").alias("dup_line_share"),
            share("n_upper", "word_chars").alias("upper_share"),
            ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
        ).alias("measures"),
    )


def group_limits(measured: DataFrame, keys: list[str], spread: float) -> DataFrame:
    """The highest usual value of each share per group: its upper quartile plus
    ``spread`` times the distance between the quartiles, and the slack at least.

    ``percentile_approx`` keeps a mergeable summary of bounded size, so a group with
    a third of all rows is summarised in every task before anything is shuffled.
    """
    groups = measured.select(*keys, "measures.*").groupBy(*keys)
    quartiles = groups.agg(*[F.percentile_approx(s, [0.25, 0.75]).alias(s) for s in SLACK])
    return quartiles.select(
        *[F.col(k).alias(f"group_{k}") for k in keys],
        F.struct(
            *[
                (F.col(s)[1] + F.greatest(spread * (F.col(s)[1] - F.col(s)[0]), F.lit(slack))).alias(s)
                for s, slack in SLACK.items()
            ]
        ).alias("limits"),
    )


def quality_rules(
    docs: DataFrame,
    language: str = "lang",
    source: str = "source",
    text: str = "text",
    carry: list[str] | None = None,
    spread: float = 3.0,
) -> DataFrame:
    """Measure every document and judge it against its language and source.

    Returns the columns in ``carry`` (all of ``docs`` when None) followed by the
    counts, ``base_failed``, ``kept`` and the shares that were judged; a carried column with a measure's name is replaced. Rows
    are judged one by one, so repeated rows get equal verdicts. A NULL text counts as
    empty, which is too short to keep. NULL languages or sources form groups of their
    own. An empty table gives an empty result.
    """
    carry = docs.columns if carry is None else carry
    measured = stored(
        with_measures(docs, text).select(
            F.struct(*[F.col("doc")[c].alias(c) for c in carry]).alias("doc"),
            F.col("doc")[language].alias("language"),
            F.col("doc")[source].alias("source"),
            "measures",
        ),
        "quality-measures",
    )
    # Written first, so that the join knows how small the limits are.
    limits = stored(group_limits(measured, ["language", "source"], spread), "quality-limits")
    same_group = F.col("language").eqNullSafe(F.col("group_language")) & F.col("source").eqNullSafe(
        F.col("group_source")
    )
    usual = reduce(lambda a, b: a & b, [F.col("measures")[s] <= F.col("limits")[s] for s in SLACK])
    judged = measured.join(limits, same_group, "left").withColumn("kept", ~F.col("measures.base_failed") & usual)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(
        *[F.col("doc")[c].alias(c) for c in carry if c not in [*counts, "kept", *SLACK]],
        *[F.col("measures")[n].alias(n) for n in counts],
        "kept",
        *[F.col("measures")[n].alias(n) for n in SLACK],
    )
