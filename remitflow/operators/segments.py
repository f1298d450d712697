"""835 text to segments, and the cutting every structural parser shares.

Each file is one row. Its text (CR and LF removed) is cut into pieces with a
regular-expression split placed just before segments of given tags, e.g.
before every CLP, PLB and SE. Each piece is then split on '~' and '*' into
its segments and elements. Pieces, claims and service lines are therefore
cut out inside the file's own row, in time linear in the file, and parsing a
corpus is a narrow, shuffle-free map over files: at any scale the work
spreads with the files and no file's segments cross the network.

Lambdas passed to array functions only use their own arguments, so no array
is rebuilt once per element.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.sources.files import accepted_files, decoded_text

Pred = Callable[[Column], Column]

SEGMENTS_TYPE = "array<array<string>>"


def clean_text(content: Column) -> Column:
    """File bytes as UTF-8 text with every CR and LF removed."""
    return F.replace(F.replace(decoded_text(content), F.lit("\r")), F.lit("\n"))


def segment_texts(text: Column) -> Column:
    """The text's segments, not yet cut into elements, without those whose tag is empty."""
    return F.filter(F.split(text, "~"), lambda s: (s != "") & ~s.startswith("*"))


def elements(segment_text: Column) -> Column:
    """A segment's elements. An escaped single character is split on without a regular expression."""
    return F.split(segment_text, r"\*")


def split_segments(text: Column) -> Column:
    """Split on '~' then '*'; drop pieces whose first element (tag) is empty."""
    return F.transform(segment_texts(text), elements)


def before_tags(tags: Sequence[str]) -> str:
    """Regex matching the '~' that ends a segment followed by one of tags."""
    return "~(?=(?:" + "|".join(tags) + ")(?:[*~]|$))"


def split_before(text: Column, tags: Sequence[str]) -> Column:
    """Text cut just before every segment tagged exactly one of tags.

    The first piece holds what precedes the first such segment (it starts with
    one of them only when the text does); every other piece starts with one.
    """
    return F.split(text, before_tags(tags))


def text_before(text: Column, tags: Sequence[str]) -> Column:
    """The first piece of :func:`split_before`; the text behind it is not searched."""
    return F.get(F.split(text, before_tags(tags), 2), 0)


def starts_with_tag(text: Column, name: str) -> Column:
    """True when the text's first segment is tagged exactly name."""
    return text.startswith(name) & ((text == name) | text.startswith(f"{name}*") | text.startswith(f"{name}~"))


def has_tag(name: str) -> Pred:
    """Whether a segment that is not yet cut into elements is tagged exactly name."""
    return lambda s: s.startswith(name) & ((s == name) | s.startswith(f"{name}*"))


def has_qualifier(name: str, qualifier: str) -> Pred:
    """Whether a segment that is not yet cut into elements has this tag and this first element."""
    return has_tag(f"{name}*{qualifier}")


def element_of(segment_texts: Column, wanted: Pred, i: int) -> Column:
    """Element i of the first wanted segment; only that segment is cut into elements."""
    return el(elements(F.get(F.filter(segment_texts, wanted), 0)), i)


def _later_segment(start: str) -> str:
    """Regex matching a segment behind the text's first one, by its tag or by its tag and first elements."""
    return "~" + re.escape(start) + r"(?=[*~]|\z)[^~]*"


def element_in(text: Column, start: str, i: int) -> Column:
    """Element i (not the tag) of the first segment behind the text's first one that starts like 'DTM*472'; null without one.

    The text is searched as it is, so none of its other segments is built.
    """
    return el(elements(F.regexp_extract(text, _later_segment(start), 0)), i)


def last_element_in(text: Column, start: str, i: int) -> Column:
    """Like :func:`element_in`, of the last such segment."""
    return el(elements(F.regexp_extract(text, f"(?s).*({_later_segment(start)})", 1)), i)


def tagged_segments(text: Column, name: str) -> Column:
    """Every segment of one tag behind the text's first segment, not yet cut into elements."""
    return F.regexp_extract_all(text, F.lit(_later_segment(name)), 0)


def first_segment(text: Column) -> Column:
    """Elements of the text's first segment."""
    return elements(F.substring_index(text, "~", 1))


def with_text(files: DataFrame) -> DataFrame:
    """Accepted files with their cleaned ``text``; content is dropped."""
    return accepted_files(files).withColumn("text", clean_text(F.col("content"))).drop("content")


def with_segments(files: DataFrame) -> DataFrame:
    """Accepted files with their segment array ``segs``; content is dropped."""
    return (
        accepted_files(files)
        .withColumn("segs", split_segments(clean_text(F.col("content"))))
        .drop("content")
    )


def tag(e: Column) -> Column:
    return F.get(e, 0)


def el(e: Column, i: int | Column) -> Column:
    """Element i of a segment, null when absent (never raises)."""
    return F.get(e, i)


def positions(n: Column) -> Column:
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def index_where(arr: Column, pred: Pred) -> Column:
    """Positions (0-based) of the elements of arr satisfying pred."""
    return F.filter(positions(F.size(arr)), lambda i: F.coalesce(pred(F.get(arr, i)), F.lit(False)))


def first_where(arr: Column, pred: Pred) -> Column:
    """First element of arr satisfying pred, or null."""
    return F.get(F.filter(arr, lambda e: F.coalesce(pred(e), F.lit(False))), 0)


def is_tag(name: str) -> Pred:
    return lambda e: tag(e) == F.lit(name)


def is_qualified(name: str, qualifier: str) -> Pred:
    return lambda e: (tag(e) == F.lit(name)) & (el(e, 1) == F.lit(qualifier))


def until_first(arr: Column, pred: Pred) -> Column:
    """Elements of arr before the first one satisfying pred (all if none)."""
    stop = F.coalesce(F.get(index_where(arr, pred), 0), F.size(arr))
    return F.slice(arr, 1, stop)


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with value computed once, however often body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), 0)


def scan(arr: Column, zero: Column, step, emit, out_type: str) -> Column:
    """Left fold over arr that emits elements along the way.

    ``step(state, x)`` gives the next state; ``emit(state, x)`` gives an array
    (maybe empty) of ``out_type`` appended to the output, computed with the
    state *before* x. Returns the concatenated output.
    """
    init = F.struct(zero.alias("s"), F.array().cast(f"array<{out_type}>").alias("out"))
    merged = F.aggregate(
        arr,
        init,
        lambda acc, x: F.struct(
            step(acc["s"], x).alias("s"), F.concat(acc["out"], emit(acc["s"], x)).alias("out")
        ),
    )
    return merged["out"]


def segment_rows(files: DataFrame) -> DataFrame:
    """One row per kept segment: (file_id, seg_pos, tag, elements)."""
    return with_segments(files).select(
        "file_id",
        F.posexplode("segs").alias("seg_pos", "elements"),
    ).select(
        "file_id",
        F.col("seg_pos").cast("int").alias("seg_pos"),
        F.get("elements", 0).alias("tag"),
        "elements",
    )
