"""Fill-in-the-middle training texts: a text is cut in three, and its middle part moves to the end.

A text is a row of units: words with the white space before them, and white
space at the end.  Both cuts lie between units.  One match of the whole text
against "any number of units" keeps the end of every unit, which gives their
number and the places of the cuts.  All other steps are Spark expressions.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACE = r"\x20\x09-\x0D"
# Nothing a unit has taken is ever given back, so a match needs one pass over the text.
UNITS = regex.compile(f"([{SPACE}]*+[^{SPACE}]++|[{SPACE}]++)*+")


def unit_cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """The number of units, and two ordered places between units that the numbers ``first`` and ``second`` choose."""
    places = [0, *UNITS.fullmatch(text).ends(1)]
    cuts = sorted((places[first % len(places)], places[second % len(places)]))
    return len(places) - 1, *cuts


def _cut_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = [unit_cuts(text.as_py(), a, b) for text, a, b in zip(texts, first.to_pylist(), second.to_pylist(), strict=True)]
    columns = list(zip(*rows, strict=True)) or [()] * 3
    return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[1:])], names=["n", "low", "high"])


def _draw(seed: int, number: int) -> Column:
    """The ``number``-th of a document's random draws, from 0 to 2**32 - 1."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42) -> DataFrame:
    """``docs`` with a column ``fim``: ``n, form, prefix_chars, middle_chars, output``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    these in form ``spm`` (suffix, prefix, middle), the others in form
    ``psm``.  All other texts are ``plain``: their output is the text, and
    the two lengths, which count code points, are NULL.  So are empty texts,
    and those that contain a mark, since they could not be restored.

    The draws depend on ``seed`` and ``doc_id`` only, so rows that repeat an
    id are drawn alike; a NULL id is drawn like an empty one.  NULL counts as
    empty text.  An existing column ``fim`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = F.arrow_udf(_cut_texts, "n long, low int, high int")
    rows = docs.withColumn("fim", cut(text, _draw(seed, 0), _draw(seed, 1)))
    low, high = F.col("fim.low"), F.col("fim.high")
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (_draw(seed, 2) % 100 >= rate)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, high + 1, F.char_length(text)))
    output = F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))
    return rows.withColumn("fim", F.struct(
        F.col("fim.n").alias("n"), form.alias("form"),
        F.when(form != "plain", low.cast("long")).alias("prefix_chars"),
        F.when(form != "plain", (high - low).cast("long")).alias("middle_chars"),
        output.alias("output")))


def restore(form: Column, output: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def between(first: str, last: str) -> Column:
        return F.substring_index(F.substring_index(output, last, 1), first, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
