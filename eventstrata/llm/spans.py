"""Find regex matches with their offsets and context, and redact spans.

Offsets are zero-based code point positions, and end offsets are exclusive. Both operations run in
time linear in the text length, regardless of the number of spans.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_size,
    col,
    concat,
    decode,
    element_at,
    encode,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from eventstrata.llm.expressions import let

CONTEXT_CHARACTERS = 40


def find_pattern_matches(
    corpus: DataFrame,
    patterns: Mapping[str, str],
    prefilters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each regex in `patterns`, keyed by kind.

    Returns one row per match: `doc_id`, `kind`, `start`, `end`, `value`, and up to
    CONTEXT_CHARACTERS of context `before` and `after` it, stopping at other matches of the same
    kind. `prefilters` optionally maps a kind to a cheap predicate that a text must pass to match.
    """

    def extract_matches(kind: str) -> Column:
        pattern = lit(patterns[kind])

        def build_match_structs(values: Column, gaps: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    lit(kind).alias("kind"),
                    i.alias("number"),
                    (length(get(gaps, i)) + length(value)).alias("advance"),
                    value.alias("value"),
                    right(get(gaps, i), lit(CONTEXT_CHARACTERS)).alias("before"),
                    left(get(gaps, i + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
                ),
            )

        def build_matches_or_empty(values: Column) -> Column:
            matches = when(
                array_size(values) > 0,
                let(build_match_structs, values, split("text", pattern)),
            )
            return matches.otherwise(array())

        may_match = (prefilters or {}).get(kind, lit(True))
        return let(
            build_matches_or_empty,
            when(may_match, regexp_extract_all("text", pattern, 0)),
        )

    end = F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number"))
    return (
        corpus.select("doc_id", inline(concat(*map(extract_matches, patterns))))
        .withColumn("end", end)
        .withColumn("start", col("end") - length("value"))
        .select("doc_id", "kind", "start", "end", "value", "before", "after")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span (`start`, `end`, `kind`) with `[kind]`. `spans` must be sorted by start."""

    def build_redacted_text(utf32_bytes: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The leading space stops the decoder from treating a character as a byte order mark.
            chunk = substr(
                utf32_bytes,
                (4 * start + 5).cast("int"),
                (4 * (end - start)).cast("int"),
            )
            return substr(
                decode(concat(substring(utf32_bytes, 1, 4), chunk), "UTF-32"), lit(2)
            )

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), span["kind"], lit("]"))
            return concat(slice_text(get(ends, i), span["start"]), placeholder)

        trailing_text = slice_text(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), trailing_text)

    # Sorting the end offsets independently gives where the text resumes, even if spans overlap.
    ends = sort_array(array_prepend(spans["end"], lit(0).cast("long")))
    redacted = let(build_redacted_text, encode(concat(lit(" "), text), "UTF-32"), ends)
    return when(array_size(spans) > 0, redacted).otherwise(text)
