"""Quality rules whose thresholds come with a bound on how many good documents they reject.

Some rules are fixed: too few words, or too many words in repeated windows.  The others share one path
of STEPS steps from loose to strict cutoffs.  Along it, a holdout of labelled documents shows how far a
stratum (a language) can go: a step is valid while an exact binomial test tells that all rules together
reject at most MAX_FALSE_REJECTION of its good documents.  The tests run in that fixed order and stop at the
first failure, and the error rate is divided over the strata, so all limits hold together with probability
1 - ERROR_RATE.  Of the valid steps, the one that best separates good from bad applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtlake.llm.tables import BLANKS, table, text_or_empty, written

#: Words of a window, a power of two.
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_FALSE_REJECTION = 0.01
ERROR_RATE = 0.05

#: Measures that a rule limits from above, each with its cutoffs from loose to strict.
RULES = {
    "symbols_per_word": [2.5, 2.0, 1.5, 1.0, 0.7, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02],
    "duplicate_lines_per_word": [0.5, 0.3, 0.2, 0.1, 0.05, 0.03, 0.02, 0.01],
    "repeated_share": [0.28, 0.25, 0.2, 0.15, 0.1, 0.05],
    "chars_per_word": [20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.5, 7.0, 6.5],
    "repetition_of_words": [10.0, 7.0, 5.0, 4.0, 3.0, 2.5, 2.2, 2.0, 1.8, 1.6],
}
#: Steps of the path; a rule with fewer cutoffs keeps each for several steps.
STEPS = max(map(len, RULES.values()))


def measures(docs: DataFrame) -> DataFrame:
    """doc_id, lang and the counts on which the rules work, from whole texts (null: none)."""
    blanks = F.lit(" \t\n\u000b\f\r")
    trimmed = docs.select("doc_id", "lang", text_or_empty().alias("text")).withColumn("body", F.btrim("text", blanks))
    split = trimmed.withColumn("words", F.when(F.col("body") == "", F.array().cast("array<string>"))
                               .otherwise(F.split("body", BLANKS)))
    counted = split.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, blanks) != "").alias("lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    spans, width = counted, 1
    while width < WINDOW_WORDS:  # the hash of a span from those of its halves
        spans = spans.withColumn("hashes", F.expr(
            f"zip_with(hashes, slice(hashes, {width + 1}, size(hashes)), (a, b) -> xxhash64(a, b))"))
        width *= 2
    gathered = spans.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_distinct",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("n_words") >= WINDOW_WORDS, F.slice("hashes", 1, F.size("hashes") - (WINDOW_WORDS - 1))).alias("windows"))
    ordered = gathered.withColumn("ordered", F.when(
        F.size("windows") > F.size(F.array_distinct("windows")),
        F.array_sort(F.transform("windows", lambda window, at: F.struct(window.alias("window"), at.alias("at"))))))
    paired = ordered.withColumn("same_as_next", F.expr(
        "zip_with(ordered, slice(ordered, 2, size(ordered)), (a, b) -> coalesce(a.window = b.window, false))"))
    found = paired.withColumn("found", F.expr(
        """array_sort(filter(zip_with(ordered, zip_with(same_as_next, concat(array(false), same_as_next),
             (next, last) -> coalesce(next, false) or last), (a, again) -> if(again, a.at, null)), at -> at is not null))"""))
    covered = F.expr(f"""aggregate(zip_with(found, slice(found, 2, size(found)),
        (a, b) -> least({WINDOW_WORDS}, coalesce(b - a, {WINDOW_WORDS}))), 0, (sum, x) -> sum + x)""")
    return found.select("doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_distinct", "n_dup_lines",
                        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def rule_values() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
        "repetition_of_words": F.sqrt(words) / F.greatest(F.sqrt(F.col("n_distinct")), F.lit(1)),
    }


def rejecting_step() -> Column:
    """The first step, from 0, at which any rule rejects a document; STEPS if none does."""
    by_rule = [STEPS - sum(((value > F.lit(RULES[name][step * len(RULES[name]) // STEPS])).cast("int") for step in range(STEPS)), F.lit(0))
               for name, value in rule_values().items()]
    return F.least(*by_rule)


def log_binomial_tail(n: str, k: str, share: float) -> Column:
    """Natural log of P(X <= k) for X binomial with ``n`` trials and chance ``share``."""
    step = f"ln(({n} - j + 1) / j) + ln({share!r} / (1 - {share!r}))"
    return F.expr(f"""aggregate(
        if({k} < 1, cast(array() as array<bigint>), sequence(1L, greatest(1L, {k}))),
        named_struct('term', {n} * ln(1 - {share!r}), 'sum', {n} * ln(1 - {share!r})),
        (acc, j) -> named_struct('term', acc.term + {step}, 'sum',
            greatest(acc.sum, acc.term + {step}) + ln(1 + exp(-abs(acc.sum - acc.term - ({step}))))),
        acc -> acc.sum)""")


def select_steps(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """The strictest useful step in each language (lang, step) that the labelled documents support.

    ``labels`` has doc_id and quality (1 good, 0 bad); a document labelled twice counts as good if
    any label says so.  A language with too few labels for a bound gets no step.
    """
    marks = (labels.where("quality is not null").groupBy("doc_id")
             .agg(F.max("quality").alias("quality")).withColumnRenamed("doc_id", "label_id"))
    counts = (measured.where(~base_failed()).join(marks, F.col("doc_id") == F.col("label_id"))
              .groupBy("lang", rejecting_step().alias("step"))
              .agg(F.count_if(F.col("quality") > 0).alias("good"), F.count_if(F.col("quality") <= 0).alias("bad")))
    stratum = Window.partitionBy("lang")
    so_far = stratum.orderBy("step")
    strata = counts.select("lang").distinct().count() or 1
    tested = (counts.select("lang", "step", *[F.sum(name).over(stratum).alias(f"all_{name}") for name in ("good", "bad")],
                            *[F.sum(name).over(so_far).alias(f"{name}_out") for name in ("good", "bad")])
              .where(F.col("step") < STEPS)
              .withColumn("valid", F.when(F.col("good_out") < F.col("all_good") * MAX_FALSE_REJECTION,
                                          log_binomial_tail("all_good", "good_out", MAX_FALSE_REJECTION)
                                          <= F.log(F.lit(ERROR_RATE / strata))).otherwise(False)))
    gain = F.col("bad_out") / F.greatest("all_bad", F.lit(1)) - F.col("good_out") / F.greatest("all_good", F.lit(1))
    return (tested.withColumn("valid", F.min("valid").over(so_far)).where("valid")
            .groupBy("lang").agg(F.max_by("step", F.struct(gain, -F.col("step"))).alias("step")))


def judge(measured: DataFrame, steps: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    by_lang = written(steps.select(F.col("lang").alias("step_lang"), F.col("step").alias("last_step")), "quality-steps")
    return (measured.join(by_lang, F.col("lang").eqNullSafe(F.col("step_lang")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (rejecting_step() > F.coalesce("last_step", F.lit(-1))))
            .drop("step_lang", "last_step"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    measured = written(measures(table(spark, folder, "documents")), "quality-measures")
    steps = select_steps(measured, table(spark, folder, "labels"))
    return judge(measured, steps).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
