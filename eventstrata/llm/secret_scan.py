"""Detect credentials with a high-recall regex, then filter false positives with a random forest."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    last,
    least,
    left,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from eventstrata.llm.corpus import texts
from eventstrata.llm.expressions import build_keyword_pattern
from eventstrata.llm.forest import LEVELS, RandomForest
from eventstrata.llm.spans import CONTEXT_CHARACTERS, find_pattern_matches
from eventstrata.llm.workspace import scratch
from eventstrata.runtime import materialise

# Context and file path keywords that indicate either a real credential or a false positive.
SECRET_WORDS = (
    "api apikey auth bearer credential key passwd password private pwd secret token"
)
HARMLESS_WORDS = (
    "checksum commit digest dummy example fake hash id md placeholder sha uuid version"
)
SECRET_PATHS = (
    "conf config credentials deploy env ini properties secrets settings yaml yml"
)
HARMLESS_PATHS = (
    "doc docs example examples fixture fixtures lock mock readme sample test tests"
)

# Key-value separator: an assignment operator or whitespace, with optional quotes.
_ASSIGNMENT_PATTERN = r"""(?:["']?\s*+(?:=>|[:=]++))?\s*+["']?"""
_SECRET_WORD_PATTERN = build_keyword_pattern(SECRET_WORDS)
_LONG_VALUE_PATTERN = r"[\w+/.!@#$%^&*~-]{8,}+"

# Matches a value and its separator prefix: any length after a secret keyword, or 8+ characters
# after = or :. Also matches a token of 16+ characters that is not a plain word.
CANDIDATE_PATTERN = (
    rf"""(?:(?=["']?[\s:=])(?<={_SECRET_WORD_PATTERN})(?>{_ASSIGNMENT_PATTERN})(?:{_LONG_VALUE_PATTERN}|[^\s"':=]++)"""
    rf"""|(?<=[:=])\s*+["']?(?!/){_LONG_VALUE_PATTERN}"""
    r"|(?<![\w+/-])(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]{16,}+)"
    rf"(?:(?<!{_SECRET_WORD_PATTERN})={{1,2}})?"
)

# Minimum and maximum length of a dictionary word.
_SHORTEST, _LONGEST = 3, 12

_FINDING_COLUMNS = ("path", "before", "value", "after")


def scan_secrets(
    documents: DataFrame,
    labelled_df: DataFrame,
    path_column: str = "source",
    threshold: float = 0.5,
    max_labelled: int = 20_000,
    dictionary: Sequence[str] | None = None,
) -> DataFrame:
    """Return each document's `n_candidates` and the `spans` classified as secrets.

    A span has `start` and `end` in code points, `kind` and `probability`; the secret itself is not
    included. `labelled_df` holds reviewed findings: `path`, `before`, `value`, `after`, `is_secret`.
    At most `max_labelled` distinct findings are used, sampled by hash. `dictionary` defaults to
    the result of `get_frequent_words` on the corpus.

    Null or missing paths and null texts are treated as empty, and unlabelled findings are ignored.
    With no findings, every candidate has probability 0.5. Documents with a null id are dropped,
    rows are deduplicated by id, extra columns are ignored and an empty corpus returns no rows.
    """
    path = col(path_column) if path_column in documents.columns else lit(None)
    corpus = texts(documents, path.cast("string").alias("path"))
    with scratch(documents.sparkSession) as persist:
        feature_cols = features(
            get_frequent_words(corpus) if dictionary is None else dictionary
        )
        feature_vector = array(*feature_cols.values())
        train_df = (
            labelled_df.filter(col("is_secret").isNotNull())
            .select(*_FINDING_COLUMNS, col("is_secret").cast("boolean").alias("label"))
            .distinct()
            .withColumn("id", xxhash64(*_FINDING_COLUMNS, "label"))
            .orderBy("id")
            .limit(max_labelled)
            .repartition(documents.sparkSession.sparkContext.defaultParallelism)
            .select("id", feature_vector.alias("features"), "label")
        )
        forest = RandomForest.fit(materialise(train_df, "examples"), len(feature_cols))

        span = struct("start", "end", "kind", "probability")
        is_candidate = col("value").isNotNull()
        result_df = (
            corpus.select("doc_id", "path")
            .join(candidates(corpus), "doc_id", "left")
            .withColumn(
                "probability", when(is_candidate, forest.probability(feature_vector))
            )
            .groupBy("doc_id")
            .agg(
                count_if(is_candidate).alias("n_candidates"),
                collect_list(when(col("probability") >= threshold, span)).alias(
                    "spans"
                ),
            )
        )
        return persist(result_df.withColumn("spans", sort_array("spans")), "secrets")


def candidates(corpus: DataFrame) -> DataFrame:
    """Return CANDIDATE_PATTERN matches, stripped of their separator prefix, with their context.

    One candidate can be the key for the next, as in "api key abc", so the context includes
    neighbouring candidates. Each run of whitespace in a prefix is collapsed to a single space.
    """
    prefix = regexp_extract("value", f"^{_ASSIGNMENT_PATTERN}", 0)
    matches_df = find_pattern_matches(
        corpus, {"secret": CANDIDATE_PATTERN}
    ).withColumns(
        {
            "start": col("start") + length(prefix),
            "value": substr("value", length(prefix) + 1),
            "before": concat("before", regexp_replace(prefix, r"\s+", " ")),
        }
    )
    context_size = CONTEXT_CHARACTERS
    window = Window.partitionBy("doc_id", "kind").orderBy("end")
    segment = concat("before", "value")
    width = lit(context_size)
    preceding = collect_list(right(segment, width)).over(
        window.rowsBetween(-context_size, -1)
    )
    following = collect_list(left(segment, width)).over(
        window.rowsBetween(1, context_size)
    )
    trailing_text = last("after").over(window.rowsBetween(0, context_size))
    after = when(
        length("after") < context_size,
        left(concat_ws("", following, trailing_text), width),
    )
    return matches_df.withColumns(
        {
            "before": right(concat_ws("", preceding, "before"), width),
            "after": coalesce(after, "after"),
        }
    )


def get_frequent_words(corpus: DataFrame, max_words: int = 4000) -> list[str]:
    """Return the `max_words` most frequent words of 3 to 12 letters a-z that occur more than once."""
    pattern = rf"(?<!\S)[a-z]{{{_SHORTEST},{_LONGEST}}}+(?!\S)"
    words_df = corpus.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    )
    word_counts = words_df.groupBy("word").count().filter(col("count") > 1)
    return [
        row.word
        for row in word_counts.orderBy(desc("count"), "word").limit(max_words).collect()
    ]


def features(dictionary: Sequence[str]) -> dict[str, Column]:
    """Build a finding's feature columns, keyed by name. Each is an integer below LEVELS."""
    path, before, value, after = (coalesce(name, lit("")) for name in _FINDING_COLUMNS)
    before = right(before, lit(CONTEXT_CHARACTERS))
    context = concat_ws(" ", before, left(after, lit(CONTEXT_CHARACTERS)))

    def bin_ratio(count: Column) -> Column:
        return ceil(count * (LEVELS - 1) / greatest(length(value), lit(1)))

    def bin_match_ratio(pattern: str) -> Column:
        return bin_ratio(regexp_count(value, lit(pattern)).cast("long"))

    feature_cols = {
        "length": least(3 * log2(greatest(length(value) / 8, lit(1))), lit(LEVELS - 1)),
        "digits": bin_match_ratio("[0-9]"),
        "capitals": bin_match_ratio("[A-Z]"),
        "separators": bin_match_ratio("[/._-]"),
        "class_changes": bin_match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "digit_letter_changes": bin_match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "vowel_changes": bin_match_ratio(
            "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
        ),
        "repeats": bin_match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": bin_ratio(_count_dictionary_chars(dictionary)),
        "secret_path": path.rlike(build_keyword_pattern(SECRET_PATHS)),
        "harmless_path": path.rlike(build_keyword_pattern(HARMLESS_PATHS)),
        "is_assigned": before.rlike(r"[:=] *[\"']?\z"),
        "after_secret_word": before.rlike(
            rf"{build_keyword_pattern(SECRET_WORDS)}\P{{L}}*\z"
        ),
        "after_harmless_word": before.rlike(
            rf"{build_keyword_pattern(HARMLESS_WORDS)}\P{{L}}*\z"
        ),
        "near_secret_word": context.rlike(build_keyword_pattern(SECRET_WORDS)),
        "near_harmless_word": context.rlike(build_keyword_pattern(HARMLESS_WORDS)),
    }
    return {name: feature.cast("int") for name, feature in feature_cols.items()}


def _count_dictionary_chars(dictionary: Sequence[str]) -> Column:
    """Count the characters of `value` covered by a dictionary word, ignoring case.

    Inlining the dictionary as SQL sends it to Spark in a single call, where it becomes a hash set.
    """
    valid_words = (
        word for word in map(str.lower, dictionary) if re.fullmatch("[a-z]+", word)
    )
    words_sql = ", ".join(f"'{word}'" for word in valid_words) or "''"
    return expr(f"""
        bigint(size(array_distinct(flatten(transform(
            regexp_extract_all(lower(coalesce(value, '')), '(?s)(?=([a-z]{{0,{_LONGEST}}})).'),
            (ahead, start) -> flatten(transform(
                filter(
                    sequence({_SHORTEST}, {_LONGEST}),
                    n -> n <= length(ahead) AND left(ahead, n) IN ({words_sql})),
                n -> sequence(start, start + n - 1))))))))
    """)
