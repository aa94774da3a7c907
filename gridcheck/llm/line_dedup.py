"""Removes lines that many documents share.

Lines are compared by a normalised key: white space stripped at both ends and A-Z
lower-cased. All work is done by Spark functions: the distinct keys of each
document are exploded and hashed, documents are counted per hash with partial
sums before the shuffle, and the shared hashes return to their documents as a
list. The texts themselves move once, to meet that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcheck.llm.rows import whole_row, with_results

BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    return F.translate(F.trim(line, F.lit(BLANKS)), _UPPER, _LOWER)


def line_hashes(text: Column) -> Column:
    """A 64-bit hash of each line's key in line order; null for lines without a key."""
    return F.transform(
        F.split(text, "\n", -1), lambda x: F.when(F.length(line_key(x)) > 0, F.xxhash64(line_key(x)))
    )


def shared_line_dedup(documents: DataFrame, min_documents: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Drops every line whose key occurs in at least ``min_documents`` documents.

    Returns the input's columns with the remaining lines in ``text``, plus
    ``n_lines`` (before dropping) and ``n_dropped``. Empty lines have no key and
    stay. A null or empty text is one empty line. Rows are taken as documents of
    their own where they repeat a key, except that equal keys share their dropped
    lines; rows with a null key lose no line.
    """
    hashed = documents.select(F.col(key).alias("_key"), line_hashes(F.col(text)).alias("_lines")).where("_key is not null")
    lines = hashed.select("_key", F.explode(F.array_distinct(F.array_compact("_lines"))).alias("_line"))
    shared = lines.groupBy("_line").agg(F.count("*").alias("_n")).where(F.col("_n") >= min_documents).select("_line")
    dropped = lines.join(shared, "_line").groupBy("_key").agg(F.collect_set("_line").alias("_bad"))
    joined = documents.select(whole_row(documents), F.col(key).alias("_key"), F.col(text).alias("_text"))
    joined = joined.join(dropped, "_key", "left")
    cut = F.split(F.coalesce("_text", F.lit("")), "\n", -1)
    kept = F.when(F.col("_bad").isNull(), cut).otherwise(
        F.filter(cut, lambda x: ~((F.length(line_key(x)) > 0) & F.array_contains("_bad", F.xxhash64(line_key(x)))))
    )
    counted = joined.select("_row", F.size(cut).cast("long").alias("_n"), kept.alias("_kept"))
    results = {text: F.array_join("_kept", "\n"), "n_lines": F.col("_n"), "n_dropped": F.col("_n") - F.size("_kept")}
    return counted.select(*with_results(documents, results))
