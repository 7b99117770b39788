"""Removal of runs of lines that repeat across a corpus, written with DataFrame functions only.

A line goes if it lies in any run that repeats an earlier one. Long runs need not
be put together for that. From each line on, the shortest run with enough words is
looked up, and so is the shortest one that ends with the line. If a long run
repeats, so do all of those inside it, and together they cover it: a line is the
start of one, or, with too few words after it, part of the one at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promosight.llm.shared import broadcast_bounded
from promosight.session import materialize


def _shortest_runs(min_words: int) -> tuple[F.Column, F.Column]:
    """The shortest runs of at least ``min_words`` words that start and that end with a line; null if there is none.

    The second is also null if it is the shortest one from its own first line on.
    """
    starting = ending = None
    for k in range(min_words):
        on = [F.col("line"), *(F.col(f"after{i}") for i in range(1, k + 1))]
        back = [*(F.col(f"before{i}") for i in range(k, 0, -1)), F.col("line")]
        runs = [F.struct(F.xxhash64(*(x["name"] for x in run)).alias("name"), run[0]["start"].alias("start"), run[-1]["start"].alias("end"))
                for run in (on, back)]
        enough = [sum((x["words"] for x in run[1:]), run[0]["words"]) >= min_words for run in (on, back)]
        spare = sum((x["words"] for x in back[:-1]), F.lit(0)) >= min_words
        starting = starting.when(enough[0], runs[0]) if k else F.when(enough[0], runs[0])
        ending = ending.when(enough[1], F.when(spare, runs[1])) if k else F.when(enough[1], F.when(spare, runs[1]))
    return starting, ending


def remove_repeated_lines(documents: DataFrame, min_words: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Delete every line of a repeated run but in the run's first occurrence.

    A run counts from ``min_words`` words on: one long line or several short
    ones. Lines are compared without the white space around them, and empty lines
    never belong to a run. The occurrence in the document with the smallest id
    stays, the earliest one there; rows with equal id and text count as one
    document. All columns and rows of ``documents`` are kept: ``text`` is
    shortened, possibly to an empty text, and ``n_lines`` and ``n_removed`` are
    added or replaced. A null text stays null, with 0 lines.
    """
    lines = (documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column, "text").alias("key"), "text")
             .select("id", "key", F.posexplode(F.split("text", "\n")).alias("start", "line"))
             .withColumn("line", F.trim(F.regexp_replace("line", "\\s+", " "))).where("line <> ''"))
    data = lines.select("id", "key", F.struct("start", F.xxhash64("line").alias("name"), F.size(F.split("line", " ")).alias("words")).alias("line"))
    order = Window.partitionBy("key", "id").orderBy("line.start")
    after = [F.lead("line", k).over(order).alias(f"after{k}") for k in range(1, min_words)]
    before = [F.lag("line", k).over(order).alias(f"before{k}") for k in range(1, min_words)]
    runs = materialize(data.select("id", "key", "line", *after, *before)
                       .select("id", "key", F.explode(F.array(*_shortest_runs(min_words))).alias("run"))
                       .where("run is not null").select("id", "key", "run.*"))
    place = F.struct("id", "key", "start")
    first = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("name", "first")
    later = runs.join(broadcast_bounded(materialize(first)), "name").where(place != F.col("first")).select("key", F.explode(F.sequence("start", "end")).alias("at"))
    removed = materialize(later.groupBy("key").agg(F.collect_set("at").alias("removed")))
    own = "__lines_key"
    joined = (documents.withColumn(own, F.xxhash64(id_column, "text"))
              .join(removed.select(F.col("key").alias(own), F.col("removed").alias("__removed")), own, "left").drop(own))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__removed"))
    kept = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    return (joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
            .withColumn("n_removed", F.coalesce(F.size("__removed"), F.lit(0)))
            .withColumn("text", F.when(F.col("__removed").isNull(), F.col("text")).otherwise(kept)).drop("__removed"))
