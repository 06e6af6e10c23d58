"""Deletes lines that occurred earlier in the corpus: runs of two or more, and single long ones.

Every line has a hash. Of each window of two successive lines the smaller hash is a fingerprint, so two texts that
share a run of two lines share a fingerprint, whatever stands around the run. Each fingerprint is matched with the
first place in the corpus where it has the same other line in its window. The match is extended over the lines before
and after it as far as both texts agree, and the later run goes. A line of LONG words or more is a fingerprint by
itself and goes also without a repeated neighbour. A single short line, such as a heading or a greeting, stays.

Earlier means a smaller key, or the same document further up. Blank lines don't count and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words from which a line goes also without a repeated neighbour.
LONG = 20
#: A character of a word, and white space.
WORD, SPACE = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]"


def _document(key: str, text: str) -> Column:
    """Identity and order of a document; rows equal in key and text are one."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("digest")).alias("doc")


def line_hashes(docs: DataFrame, key: str, text: str) -> DataFrame:
    """doc and, in order, its lines that aren't blank: `lines` (hash, at, long), at being the line's number."""
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
        F.when(line.rlike(WORD), F.xxhash64(line)).alias("hash"), i.alias("at"),
        line.rlike(f"^{SPACE}*+(?:{WORD}++{SPACE}++){{{LONG - 1}}}{WORD}").alias("long")))
    return (docs.select(_document(key, text), F.filter(numbered, lambda line: line["hash"].isNotNull()).alias("lines"))
            .where(F.size("lines") > 0).groupBy("doc").agg(F.first("lines").alias("lines")))


def fingerprints(lines: DataFrame) -> DataFrame:
    """hash, doc and place (index in lines): the smaller line of every window, told apart by the other, and every long line."""
    own = F.transform("lines", lambda line, i: F.struct(line["hash"].alias("hash"), i.alias("place"), line["long"].alias("long")))
    following = F.slice("lines", 2, F.size("lines"))

    def smaller(line: Column, after: Column) -> Column:
        first = line["hash"] <= after["hash"]
        return F.when(after.isNotNull(), F.struct(
            F.xxhash64(F.least(line["hash"], after["hash"]), F.greatest(line["hash"], after["hash"]), first).alias("hash"),
            F.when(first, line["place"]).otherwise(line["place"] + 1).alias("place")))

    windows = F.filter(F.zip_with(own, following, smaller), lambda found: found.isNotNull())
    alone = F.transform(F.filter(own, lambda line: line["long"]), lambda line: F.struct(line["hash"].alias("hash"), line["place"].alias("place")))
    return lines.select("doc", F.explode(F.concat(windows, alone)).alias("print")).select("print.hash", "doc", "print.place")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc and `gone`, the numbers of its lines that were seen earlier."""
    lines = line_hashes(docs, key, text)
    prints = fingerprints(lines)
    first = prints.groupBy("hash").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    # One row for each pair of texts and each distance between their lines, however many fingerprints agree.
    matches = (prints.join(first, "hash").where(F.struct("doc", "place") > F.col("first"))
               .select("doc", F.col("first.doc").alias("source"), (F.col("place") - F.col("first.place")).alias("shift")).distinct())
    source = lines.select(F.col("doc").alias("source"), F.transform("lines", lambda line: line["hash"]).alias("earlier"))
    equal = F.transform("lines", lambda line, i: F.coalesce(
        (i >= F.col("shift")) & (line["hash"] == F.get(F.col("earlier"), i - F.col("shift"))), F.lit(False)))
    same = lambda i: F.coalesce(F.get(F.col("equal"), i), F.lit(False))
    seen = F.filter(F.transform("lines", lambda line, i: F.when(same(i) & (line["long"] | same(i - 1) | same(i + 1)), line["at"])),
                    lambda at: at.isNotNull())
    return (matches.join(lines, "doc").join(source, "source").withColumn("equal", equal).select("doc", seen.alias("gone"))
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone")).where(F.size("gone") > 0))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with the repeated lines deleted from `text`, and the column `n_lines_removed`.

    A null text stays null. A text loses all its lines if all were seen earlier, and is then empty.
    """
    found = repeated_lines(docs, key, text).select(F.col("doc").alias("_repeating_doc"), F.col("gone").alias("_repeated_lines"))
    lines, gone = F.col("_all_lines"), F.col("_repeated_lines")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    kept = F.when(gone.isNull(), F.col(text)).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
    return docs.join(found, _document(key, text) == F.col("_repeating_doc"), "left").withColumn("_all_lines", F.split(text, "\n", -1)).select(
        *(kept.alias(name) if name == text else F.col(name) for name in docs.columns if name != "n_lines_removed"),
        F.coalesce(F.size(gone), F.lit(0)).cast("bigint").alias("n_lines_removed"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines and the long lines that occur earlier in the corpus."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
