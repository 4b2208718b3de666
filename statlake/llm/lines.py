"""Remove lines that an earlier document or line already has, give or take one word.

Of lines that are equal, or that differ by one word replaced, added or left
out, the earliest stays: the one in the document of the smallest id, then the
one further up.  Lines under ``least_words`` words, and so text written without
spaces, may differ by one character instead of one word.  How much white space
stands between words, or around a line, makes no difference.  Every line is judged on the input, so a line goes if an
earlier line is that near, whether or not that one stays itself.

Near lines are found in a deletion neighbourhood: two lines within one edit
become equal when each loses at most one word.  Each line's variants with one
word left out are hashed, and equal hashes meet in an aggregation that keeps
the earliest line; the edit distance is then verified on the words.  No pairs
are listed, however many lines share a variant.

Most lines have no near line, so most variants are never made.  An edit lies in
one half of a line and leaves the rest untouched: only lines that share such a
rest with another line go on.  The same is then asked of eighths, of eighths of
those in long lines, and so on; only words in the short spans that are left get
variants.

In short lines, characters take the place of words in all of this.  A line one
word short of ``least_words`` is also compared with lines that have one more.

Lines under ``least_chars`` characters go only if they are equal: one character
more or less makes them another line.  Blank lines part paragraphs and stay.
Null texts stay null.  A null id counts as larger than any other.  Repeated rows lose the same
lines, and are not compared with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.llm.columns import keeps_columns
from statlake.session import checkpoint_dir

LEAST_CHARS = 15
LEAST_WORDS = 8
PARTS = 8
SPAN = 32
BROADCAST_BYTES = 32 << 20
SPACES = r"[\x20\x09\x0B-\x0D]+"
NO_ID = (1 << 63) - 1


def measured(table: DataFrame, row_bytes: Column) -> DataFrame:
    """A checkpointed table, to be broadcast if its rows take up to ``BROADCAST_BYTES``."""
    size = table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def even_spaces(text: str) -> Column:
    """The text with one space between words and none around lines; most texts are so already."""
    uneven = F.col(text).startswith(" ") | F.col(text).endswith(" ")
    for spaces in ("  ", " \n", "\n ", "\t", "\v", "\f", "\r"):
        uneven |= F.col(text).contains(spaces)
    evened = F.regexp_replace(F.regexp_replace(text, SPACES, " "), " ?\n ?", "\n")
    return F.when(uneven, F.trim(evened)).otherwise(F.col(text))


def text_lines(docs: DataFrame) -> DataFrame:
    """(at, hash, line): every line but blank ones with its place, which orders all lines."""
    lines = docs.select("_doc", "_row", F.posexplode(F.split(even_spaces("text"), "\n")).alias("_line", "line"))
    return lines.where("line != ''").select(
        F.struct("_doc", "_row", "_line").alias("at"), F.xxhash64("line").alias("hash"), "line")


def half_keys(words: str, by_words: bool, longer: tuple[int, ...] = (0, 1)) -> Column:
    """Hashes of each half of a line, for the other half to hold the edit; see ``part_keys``."""
    keys = []
    for more in longer:
        length = F.size(words) - more
        half = F.shiftright(length, 1)
        for j, rest in enumerate((F.slice(words, half + 1 + more, F.size(words)), F.slice(words, F.lit(1), half))):
            keys.append(F.xxhash64(F.lit(by_words), length, F.lit(j), rest))
    return F.array(*keys)


def with_halves(lines: DataFrame, least_chars: int, least_words: int) -> DataFrame:
    """Add ``halves``: the keys of each line's halves, or null for a line too short to have near ones."""
    words = F.split("line", " ")
    by_words = F.size("words") >= least_words
    halves = F.when(by_words, half_keys("words", True)).when(
        F.size("words") == least_words - 1, F.concat(half_keys("chars", False), half_keys("words", True, (0,)))).otherwise(
        half_keys("chars", False))
    return (lines.withColumn("words", words).withColumn("chars", F.when(~by_words, F.split("line", "")))
            .withColumn("halves", F.when(F.length("line") >= least_chars, halves)).drop("words", "chars"))


def in_units(lines: DataFrame, least_words: int) -> DataFrame:
    """Lines as ``words``, which are single characters where ``by_words`` is false.

    Lines one word short of ``least_words`` come in both forms: as words they
    are only compared with lines that have one more (``only_whole``).
    """
    words, chars = F.split("line", " "), F.split("line", "")

    def unit(by_words: bool, parts: Column, only_whole: bool = False) -> Column:
        return F.struct(F.lit(by_words).alias("by_words"), F.lit(only_whole).alias("only_whole"), parts.alias("words"))

    units = F.when(F.size(words) >= least_words, F.array(unit(True, words))).when(
        F.size(words) == least_words - 1, F.array(unit(False, chars), unit(True, words, True))).otherwise(
        F.array(unit(False, chars)))
    return lines.withColumn("unit", F.explode(units)).select("hash", "first", "unit.*")


def without(start: Column, end: Column) -> Column:
    """The words but for those from ``start`` (from 0) up to ``end``."""
    return F.concat(F.slice("words", F.lit(1), start), F.slice("words", end + 1, F.size("words")))


def part_keys(parts: int) -> Column:
    """(key, longer, start, end) for each part of the span from ``start`` to ``end``: a hash of the line without it.

    Lines one edit apart share a key of the part that holds the edit.  A line
    of n words is compared with lines of n words, and as the ``longer`` one,
    whose part has a word more, with lines of n - 1 words.
    """
    more = F.col("longer").cast("int")
    length = F.col("end") - F.col("start") - more

    def part(j: Column) -> Column:
        start = F.col("start") + F.floor(j * length / parts).cast("int")
        end = F.col("start") + F.floor((j + 1) * length / parts).cast("int")
        return F.struct(F.xxhash64("by_words", F.size("words") - more, start, end, without(start, end + more)).alias("key"),
                        F.col("longer"), start.alias("start"), (end + more).alias("end"))

    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), part)


def sharing(keyed: DataFrame) -> DataFrame:
    """Rows of (hash, key, ...) whose key another line has too."""
    shared = (keyed.groupBy("key").agg(F.min("hash").alias("least"), F.max("hash").alias("most"))
              .where("least < most").select("key"))
    return keyed.join(shared, "key")


def edited_spans(known: DataFrame) -> DataFrame:
    """(hash, by_words, longer, start, end): short spans without which a line equals another one.

    Spans are cut into parts until they are short, so the work grows with a
    line's length, not with its square.
    """
    sides = F.when(F.col("only_whole"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    spans = known.select("hash", "by_words", "words", F.explode(sides).alias("longer"), F.lit(0).alias("start"),
                         F.size("words").alias("end"))
    short = F.col("end") - F.col("start") - F.col("longer").cast("int") <= SPAN
    found = []
    while not found or not spans.isEmpty():
        parts = sharing(spans.select("hash", "by_words", F.explode(part_keys(PARTS)).alias("part"))
                        .select("hash", "by_words", "part.*")).drop("key").checkpoint()
        found.append(parts.where(short))
        spans = parts.where(~short).join(known.select("hash", "by_words", "words"), ["hash", "by_words"])
    return reduce(DataFrame.union, found)


def one_edit_apart(a: str, b: str) -> Column:
    """Whether two word lists are equal but for one word replaced, added or left out."""
    differ = F.expr(f"array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false)").cast("int")

    def rest(words: str, skipped: int) -> Column:
        return F.slice(words, differ + skipped, F.size(words) + 1)

    return (differ == 0) | (rest(a, 1) == rest(b, 1)) | (rest(a, 1) == rest(b, 0)) | (rest(a, 0) == rest(b, 1))


def near_lines(lines: DataFrame, distinct: DataFrame, least_words: int) -> DataFrame:
    """(hash, until): lines with an earlier line one edit away, and the place of the earliest."""
    halves = distinct.where("halves IS NOT NULL").select("hash", F.explode("halves").alias("key"))
    candidates = sharing(halves).select("hash").distinct().checkpoint()
    known = in_units(lines.join(measured(candidates, F.lit(40)), "hash").groupBy("hash")
                     .agg(F.min("at").alias("first"), F.min("line").alias("line")), least_words).checkpoint()

    # A line without one word meets lines that lack a word at the same place,
    # which are one replacement away, and whole lines that are a word shorter.
    def variant(i: Column) -> Column:
        rest = without(i, i + 1)
        return F.when(F.col("longer"), F.struct(F.xxhash64("by_words", rest).alias("key"), F.lit("lacking").alias("side"))).otherwise(
            F.struct(F.xxhash64("by_words", rest, i).alias("key"), F.lit("replaced").alias("side")))

    whole = F.struct(F.xxhash64("by_words", "words").alias("key"), F.lit("whole").alias("side"))
    places = F.when((F.col("end") > F.col("start")) & ~F.col("only_whole"), F.sequence("start", F.col("end") - 1)).otherwise(
        F.array().cast("array<int>"))
    unit = ["hash", "by_words"]
    sides = (edited_spans(known).join(known, unit)
             .select(*unit, "first", F.explode(F.concat(F.array(whole), F.transform(places, variant))).alias("s"))
             .select(*unit, "first", "s.*").distinct().checkpoint())
    line = F.struct("first", "hash")
    meeting = sides.groupBy("key").agg(*[F.min(F.when(F.col("side") == side, line)).alias(side)
                                         for side in ("whole", "lacking", "replaced")])
    other = F.when(F.col("side") == "whole", F.col("lacking")).when(
        F.col("side") == "lacking", F.col("whole")).otherwise(F.col("replaced"))
    found = (sides.join(meeting, "key").withColumn("other", other).where("other.first < first")
             .groupBy(*unit).agg(F.min("other").alias("other")))
    words = known.select(*unit, "words")
    others = words.select(F.col("hash").alias("_hash"), F.col("by_words").alias("_by_words"), F.col("words").alias("_words"))
    return (found.join(words, unit)
            .join(others, (F.col("other.hash") == F.col("_hash")) & (F.col("by_words") == F.col("_by_words")))
            .where(one_edit_apart("words", "_words")).select("hash", F.col("other.first").alias("until")))


@keeps_columns
def remove_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without repeated lines, and ``n_lines`` and ``n_removed``.

    Input columns of those two names are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.drop("n_lines", "n_removed").withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "_row": F.xxhash64("doc_id", "text")})
    lines = text_lines(keyed)
    distinct = (with_halves(lines, least_chars, least_words)
                .groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("copies"),
                                     F.min("halves").alias("halves")).checkpoint())
    limits = (distinct.where("copies > 1").select("hash", F.col("first").alias("until"))
              .union(near_lines(lines, distinct, least_words)).groupBy("hash").agg(F.min("until").alias("until")).checkpoint())
    removed = (lines.select("at", "hash").join(measured(limits, F.lit(80)), "hash").where("at > until")
               .groupBy("at._doc", "at._row").agg(F.collect_set("at._line").alias("_removed")).checkpoint())
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_removed"))
    return (keyed.join(measured(removed, 120 + 4 * F.size("_removed")), ["_doc", "_row"], "left").withColumn("_lines", F.split("text", "\n"))
            .withColumns({"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")),
                          "n_removed": F.coalesce(F.size("_removed"), F.lit(0)),
                          "text": F.when(F.col("_removed").isNull(), F.col("text")).otherwise(
                              F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))})
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed")], "n_lines", "n_removed"))


def repeated_lines_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
