"""Quality rules whose cutoffs are chosen so that they rarely reject good documents.

Every measure (higher is worse) has a list of cutoffs. On labelled documents, kept apart from any
training, each cutoff is tested in each stratum: if it rejected a share of ALLOWED or more of the good
documents, would it be a chance of at most RISK that so few of them exceed it? The exact binomial
distribution answers that, and RISK is divided by the number of tests. The strictest cutoff that passes
is used; a stratum in which none passes is not judged by that measure.

All work on rows is done by built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.session import run_folder

#: Languages that are strata of their own; all others, and null, are one more stratum.
LANGUAGES = ("en", "de", "fr", "es")
#: Shares from 0.005 to about 1, each a fifth above the one before.
CUTOFFS = tuple(round(0.005 * 1.2 ** i, 6) for i in range(30))
#: Of good documents, the share that all measures together may reject, and the chance that it is exceeded anywhere.
ALLOWED, RISK = 0.04, 0.05
SPACE = r"\x20\x09-\x0D"


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct `counts` of its text; a null text has no words.

    n_words, word_chars (characters in words), n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in runs of three that the text has more than once),
    n_capitals, n_marks (exclamation marks) and n_lines (with a word).
    """
    whole = F.coalesce(text, F.lit(""))
    without = lambda pattern: (F.char_length(whole) - F.char_length(F.regexp_replace(whole, pattern, ""))).cast("bigint")
    steps = docs.withColumns({
        "_words": F.filter(F.split(whole, f"[{SPACE}]+", -1), lambda word: word != ""),
        "_lines": F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))})
    last = F.size("_words") - 3
    run = F.transform(F.slice("_words", 1, F.greatest(last + 1, F.lit(0))), lambda word, i: F.concat_ws(
        " ", word, F.get(F.col("_words"), i + 1), F.get(F.col("_words"), i + 2)))
    steps = steps.withColumn("_runs", run)
    # Only texts with a repeated run are sorted; equal runs are then neighbours.
    several = F.size(F.array_distinct("_runs")) < F.size("_runs")
    steps = steps.withColumn("_sorted", F.when(several, F.sort_array(F.transform("_runs", lambda r, i: F.struct(r.alias("run"), i.alias("at"))))))
    beside = lambda i: F.get(F.col("_sorted"), i)["run"]
    again = F.filter("_sorted", lambda r, i: F.coalesce(r["run"] == beside(i - 1), F.lit(False)) | F.coalesce(r["run"] == beside(i + 1), F.lit(False)))
    steps = steps.withColumn("_again", F.sort_array(F.transform(again, lambda r: r["at"])))
    covered = F.aggregate("_again", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), lambda s, at: F.struct(
        (s["n"] + at + 3 - F.greatest(at, s["reach"])).alias("n"), (at + 3).alias("reach")), lambda s: s["n"])
    counts = {
        "n_words": F.size("_words"), "word_chars": F.char_length(F.array_join("_words", "")), "n_symbols": without("[#*$%&|<>]"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": without(r"\p{Lu}"), "n_marks": without("!"), "n_lines": F.size("_lines")}
    return steps.select(*(name for name in docs.columns if name != "counts"), F.struct(*(value.cast("bigint").alias(name) for name, value in counts.items())).alias("counts"))


def measures() -> dict[str, Column]:
    """The measures that cutoffs apply to, from the columns of `counts`; 0 for a text without words."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(f"counts.{part}"), F.col(f"counts.{whole}")), F.lit(0.0))
    return {"symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "word_chars"),
            "marks": share("n_marks", "n_words"), "dup_lines": share("n_dup_lines", "n_lines")}


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from 9 up; exact to about 12 digits."""
    x = n.cast("double") + 9
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return series - reduce(lambda a, b: a + b, (F.log(n.cast("double") + i) for i in range(1, 9)))


def binomial_tail(k: Column, n: Column, p: float, terms: int = 10_000) -> Column:
    """Chance of k successes or fewer in n trials of probability p.

    Beyond `terms` terms the rest is replaced by an upper bound. Where k is not below n * p the answer is 1,
    which no test here can pass.
    """
    top = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    ratio = lambda i: i * (1 - p) / ((n - i + 1) * p)  # of the term for i - 1 to that for i
    start = F.struct(top.alias("term"), top.alias("sum"))
    steps = F.sequence(F.lit(0), F.least(k, F.lit(terms)).cast("int"))
    summed = F.aggregate(steps, start, lambda s, i: F.struct((s["term"] * ratio(k - i)).alias("term"), (s["sum"] + s["term"] * ratio(k - i)).alias("sum")))
    rest = F.when(k > terms, summed["term"] * F.try_divide(ratio(k - terms), 1 - ratio(k - terms))).otherwise(0.0)
    return F.when(k < n * p, F.least(summed["sum"] + rest, F.lit(1.0))).otherwise(1.0)


def stratum(column: str = "lang", known: tuple[str, ...] = LANGUAGES) -> Column:
    return F.when(F.col(column).isin(*known), F.col(column)).otherwise("other")


def safe_cutoffs(good: DataFrame, names: list[str], allowed: float = ALLOWED, risk: float = RISK) -> DataFrame:
    """One row per stratum with the strictest safe cutoff of every measure, or null.

    `good` has labelled good documents: stratum and the measures. There is at most a chance of `risk` that the
    cutoffs together reject more than `allowed` of all good documents in any stratum.
    """
    tests = [(name, i) for name in names for i in range(len(CUTOFFS))]
    counted = good.groupBy("stratum").agg(F.count("*").alias("n"), *(
        F.count_if(F.col(name) > CUTOFFS[i]).alias(f"{name}_{i}") for name, i in tests))
    one = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.lit(CUTOFFS[i]).alias("cutoff"), F.col(f"{name}_{i}").alias("k"))
                              for name, i in tests)))
    level = risk / (len(tests) * (len(LANGUAGES) + 1))
    safe = counted.select("stratum", "n", one.alias("test")).where(binomial_tail(F.col("test.k"), F.col("n"), allowed / len(names)) <= level)
    return safe.groupBy("stratum").agg(*(F.min(F.when(F.col("test.name") == name, F.col("test.cutoff"))).alias(f"max_{name}") for name in names))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """`docs` without its text, with `counts`, base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words in repeated runs of three. kept is false for
    these and for documents above a safe cutoff of their stratum. `labels` has the key and quality (1: good).
    A null key has no label; repeated rows are judged alike. Columns of `docs` with these names are replaced.
    """
    spark, names = docs.sparkSession, list(measures())
    folder = run_folder(spark, "quality_counts")
    others = [name for name in docs.columns if name not in (text, "counts", "base_failed", "kept")]
    counted = with_counts(docs, text).select(
        F.struct(*others).alias("others"), F.col(key).alias("key"), "counts", stratum(language).alias("stratum"),
        *(value.alias(name) for name, value in measures().items()))
    counted.write.parquet(folder)  # used twice, for the cutoffs and for the verdict
    rows = spark.read.parquet(folder)
    good = rows.join(labels.where("quality = 1").select(F.col(key).alias("key")), "key")
    limits = safe_cutoffs(good, names)  # a row for each of the few strata
    words = F.col("counts.n_words")
    failed = (words < 50) | (100 * F.col("counts.n_repeat_words") > 50 * words)
    above = reduce(lambda a, b: a | b, (F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False)) for name in names))
    return rows.join(F.broadcast(limits), "stratum", "left").select(
        "others.*", "counts", failed.alias("base_failed"), (~failed & ~above).alias("kept"))


def document_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    return judge(docs, spark.read.parquet(f"{base}/labels.parquet")).select(
        "doc_id", *(f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept")
