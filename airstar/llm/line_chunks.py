"""Remove passages of whole lines that documents share.

A text is cut into lines, each with the blank lines after it. Only lines that occur more
than once can belong to a shared passage, so only runs of such lines are looked at. From
each line of a run, and up to each line, the shortest stretch of enough words is taken.
Two copies of a passage hold the same stretches, which cover all of its lines, whatever
stands around them. Every stretch that an earlier place holds is taken out.

All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.session import Scratch

PASSAGE_WORDS = 40  # a passage with fewer words stays
COMMON = 1000  # a key with more than one in so many rows is common; there are fewer such keys than this

_SPACE = " \t\r\n\f\v"
# Scripts written without spaces: two characters count as a word.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
_WORD = rf"(?:[{_UNSPACED}]{{1,2}}+|[^\s{_UNSPACED}]++)\s*+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.length(F.regexp_replace(F.btrim(text, F.lit(_SPACE)), _WORD, "w"))


def _blank(text: Column) -> Column:
    return F.btrim(text, F.lit(_SPACE)) == ""


def chunks(text: Column) -> Column:
    """The text cut into lines, each with the blank lines after it; joined by line ends they are the text."""

    def ends(lines: Column) -> Column:
        return _with(F.transform(lines, _blank), lambda blank: F.filter(
            F.sequence(F.lit(1), F.size(lines)), lambda i: ~F.coalesce(F.get(blank, i), F.lit(False))))

    def join(lines: Column) -> Column:
        return _with(ends(lines), lambda at: F.transform(at, lambda end, k: _with(
            F.coalesce(F.get(at, k - 1), F.lit(0)),
            lambda start: F.array_join(F.slice(lines, start + 1, end - start), "\n"))))

    return _with(F.split(text, "\n", -1), join)


def _stretches(run: Column, least: int) -> Column:
    """From and up to each line of a run, the shortest stretch of ``least`` words: its first line and its length."""

    def length(lines: Column) -> Column:
        return F.aggregate(lines, F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")), lambda sum_, line: F.when(
            sum_["words"] >= least, sum_).otherwise(F.struct(
                (sum_["words"] + line["words"]).alias("words"), (sum_["lines"] + 1).alias("lines"))),
            lambda sum_: F.when(sum_["words"] >= least, sum_["lines"]))

    def around(_: Column, i: Column) -> Column:
        # A line has a word at least, so ``least`` lines are enough.
        before = F.reverse(F.slice(run, F.greatest(i + 2 - least, F.lit(1)), F.least(i + 1, F.lit(least))))
        return F.array(_with(length(F.slice(run, i + 1, F.lit(least))), lambda n: F.struct(i.alias("first"), n.alias("lines"))),
                       _with(length(before), lambda n: F.struct((i + 1 - n).alias("first"), n.alias("lines"))))

    return F.array_distinct(F.filter(F.flatten(F.transform(run, around)), lambda s: s["lines"].isNotNull()))


def _join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` and their ``groups``, which have one row and the row count ``n`` for each key.

    Common keys are few whatever the input, so they are broadcast: no task gets all rows of one.
    """
    common = F.col("n") * COMMON > rows.count()
    often, seldom = (F.broadcast(groups.where(common).drop("n")), groups.where(~common).drop("n"))
    return rows.join(often, key).unionByName(rows.join(often, key, "left_anti").join(seldom, key))


def remove_repeated_passages(docs: DataFrame, scratch: Scratch, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with every later copy of a shared passage taken out of ``text``.

    The first copy, by doc_id and place, stays. Whole lines are compared by their SHA-256,
    so a passage counts when its lines are equal; blank lines in it do not count and go
    with it. Words are what white space parts, however much of it; in scripts without
    spaces two characters count as one. All columns stay; ``removed_chunks`` is added, or
    replaced, and says how many lines with words a text lost. A copied document loses all
    its text and keeps its row. NULL and empty texts stay as they are. Rows that are equal in doc_id
    and text count as one document and are treated alike; a NULL doc_id comes first.
    """
    kept = [c for c in docs.columns if c != "removed_chunks"]
    keyed = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
                        F.col("text").cast("string").alias("body"))
    keyed = keyed.withColumn("version", F.xxhash64("body"))
    parts = keyed.select("id", "version", F.posexplode(chunks(F.col("body"))).alias("place", "chunk")).where(
        ~_blank(F.col("chunk"))).withColumn("line", F.substring_index("chunk", "\n", 1))
    lines = scratch.put(parts.select(
        "id", "version", "place", F.left(F.sha2("line", 256), F.lit(32)).alias("digest"),
        _words(F.col("line")).cast("int").alias("words")), "lines")
    again = scratch.put(lines.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1"), "repeated-lines")
    in_text = "row_number() over (partition by id, version order by place)"  # no more rows than the text has lines
    runs = _join_groups(lines, again, "digest").distinct().withColumn("run", F.col("place") - F.expr(in_text)).groupBy(
        "id", "version", "run").agg(F.sum("words").alias("words"), F.sort_array(F.collect_list(
            F.struct("place", "digest", "words"))).alias("lines")).where(F.col("words") >= passage_words)
    stretch = F.slice("lines", F.col("at.first") + 1, F.col("at.lines"))
    found = scratch.put(runs.select("id", "version", "lines", F.explode(_stretches(F.col("lines"), passage_words)).alias("at")).select(
        "id", "version", F.get("lines", F.col("at.first"))["place"].alias("place"), F.col("at.lines").alias("size"),
        F.sha2(F.array_join(stretch["digest"], ""), 256).alias("passage")), "passages")
    first = scratch.put(found.groupBy("passage").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "version", "place")).alias("first")).where("n > 1"), "first-copies")
    later = _join_groups(found, first, "passage").where(F.struct("id", "version", "place") != F.col("first"))
    removed = later.select("id", "version", F.explode(F.expr("sequence(place, place + size - 1)")).alias("place")).distinct(
        ).groupBy("id", "version").agg(F.collect_list("place").alias("places"))

    left = _with(chunks(F.col("body")), lambda own: F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(own) - 1), "places"), lambda i: F.get(own, i)), "\n"))
    return keyed.join(removed, ["id", "version"], "left").select(
        *(F.when(F.col("places").isNull(), F.col("body")).otherwise(left).alias("text") if c == "text" else F.col("row")[c].alias(c)
          for c in kept),
        F.coalesce(F.size("places"), F.lit(0)).alias("removed_chunks"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of tables without their repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, Scratch(spark, "line-chunks"))
