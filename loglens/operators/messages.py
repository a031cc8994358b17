"""Structure in free text: the words that a kind of message always has, and the values that vary.

A program prints a message from a pattern: most words stay, a few are filled in. Words with digits are
taken as values at once. Of the others, a word belongs to the pattern if it often stands in its place while
another word stands in another place: fixed words come together every time, whereas a value is one of many.
Shares are used and not counts, so that a value of a common pattern isn't taken for a word of a rare one.

Messages are first reduced to shapes, which leave out all words with digits, and counted. Only shapes are
taken apart into pairs of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.sources.workspace import stored

VALUE = "<*>"
#: Two words belong to one pattern if they come together more than ``LEAST`` times plus this share of all
#: messages that have the second. A value that is one of a hundred or more stays below it.
LEAST, SHARE = 25, 0.015
# How far apart the words of a pair are. Places go round, so each word of a short message meets all others.
DISTANCES = [*range(1, 9), *(2 ** k for k in range(4, 24))]


def _varies(word: Column) -> Column:
    """Whether a word is a value whatever stands around it."""
    return word.rlike("[0-9]") | word.contains(VALUE)


def _pairs(shapes: DataFrame) -> DataFrame:
    """Every word of a shape with words in other places."""
    apart = (shapes.select("shape", "format", "messages", "size", F.split("text", " ").alias("words"))
             .withColumn("distance", F.explode(F.array(*map(F.lit, DISTANCES)))).where("distance < size"))
    words, other = F.col("words"), lambda place: (place + F.col("distance")) % F.col("size")
    pair = lambda word, place: F.struct(
        place.alias("place"), word.alias("word"), other(place).alias("other_place"),
        F.get(words, other(place)).alias("other"))
    return (apart.select("shape", "format", "messages", "size", F.inline(F.transform("words", pair)))
            .where(~F.col("word").isin("", VALUE) & ~F.col("other").isin("", VALUE)))


def _fixed_words(shapes: DataFrame) -> DataFrame:
    """``shape, fixed``: for each place up to the last fixed word, '1' if its word is fixed. Shapes without any are left out."""
    pairs, where = _pairs(shapes), ["format", "size", "other_place", "other"]
    alone = (shapes.select("format", "messages", "size", F.posexplode(F.split("text", " ")).alias("other_place", "other"))
             .groupBy(*where).agg(F.sum("messages").alias("alone")).where(F.col("alone") > LEAST))
    together = (pairs.groupBy(*where, "place", "word").agg(F.sum("messages").alias("together"))
                .where(F.col("together") > LEAST))
    fixed = together.join(alone, where).where(F.col("together") > LEAST + SHARE * F.col("alone"))
    places = (pairs.join(fixed, [*where, "place", "word"], "left_semi")
              .groupBy("shape").agg(F.sort_array(F.collect_set("place")).alias("places")))
    skipped = lambda place, i: place - F.coalesce(F.get("places", i - 1), F.lit(-1)) - 1
    flags = F.transform("places", lambda place, i: F.concat(F.repeat(F.lit("0"), skipped(place, i)), F.lit("1")))
    return places.select("shape", F.split(F.array_join(flags, ""), "").alias("fixed"))


def split_messages(messages: DataFrame) -> DataFrame:
    """``messages`` (``format``, ``message`` and any keys) with each message's ``template`` and ``values``.

    The template has ``<*>`` in place of each value; with the values put back in order, it is the message again.
    Messages of a format that are equal get equal templates. Where too few messages are alike to tell, only words
    with digits are values. A null message has a null template and no values.
    """
    words = F.split("message", " ")
    text = F.array_join(F.transform(words, lambda word: F.when(_varies(word), VALUE).otherwise(word)), " ")
    shaped = messages.withColumn("text", text).withColumn("shape", F.xxhash64("format", "text"))
    shapes = stored(shaped.where("text is not null").groupBy("shape", "format", "text").agg(
        F.count("*").alias("messages")).withColumn("size", F.size(F.split("text", " "))), "message-shapes")
    found = shaped.join(_fixed_words(shapes), "shape", "left")
    fixed = F.col("fixed")
    stays = lambda word, place: ~_varies(word) & (
        (word == "") | fixed.isNull() | F.coalesce(F.get(fixed, place) == "1", F.lit(False)))
    template = F.transform(words, lambda word, place: F.when(stays(word, place), word).otherwise(VALUE))
    values = F.filter(words, lambda word, place: ~stays(word, place))
    return found.select(*messages.columns, F.array_join(template, " ").alias("template"),
                        F.coalesce(values, F.array().cast("array<string>")).alias("values"))
