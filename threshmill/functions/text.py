r"""Column expressions for splitting and normalizing plain text.

Whitespace means U+0009 to U+000D and U+0020, matching ``\s`` in Java regular expressions.
A word is a sequence of non-whitespace characters, and lines are delimited by line feeds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from threshmill.functions.common import bind

_HORIZONTAL_WHITESPACE = r"[\t\x0B\f\p{Zs}]"


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null input."""
    return array_remove(split(coalesce(text, lit("")), r"\s+"), "")


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null input."""
    return size(words(text)).cast("long")


def char_count(text: Column) -> Column:
    """Return the number of code points, or 0 for null input."""
    return coalesce(length(text), lit(0)).cast("long")


def split_lines(text: Column) -> Column:
    """Split text into lines, including blank ones."""
    return split(text, "\n")


def has_word(line: Column) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return line.rlike(r"\S")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split_lines(text), has_word)


def normalize(text: Column) -> Column:
    """Normalize line endings and spaces, remove control characters and trim each line."""
    text = regexp_replace(text, r"\r\n?", "\n")
    text = regexp_replace(text, r"[\p{Cc}&&[^\t-\f]]+", "")
    text = regexp_replace(
        text, rf"{_HORIZONTAL_WHITESPACE}(?:{_HORIZONTAL_WHITESPACE}+|(?<! ))", " "
    )
    return trim(regexp_replace(text, r" \n ?|\n ", "\n"))


def deduplicate_lines(lines: Column) -> Column:
    """Deduplicate an array of lines, keeping first occurrences and all blank lines."""
    # Make blank lines unique by appending their index. A line feed is a safe separator because
    # no line contains one.
    dedup_keys = transform(
        lines,
        lambda line, i: when(has_word(line), line).otherwise(concat_ws("\n", line, i)),
    )
    return transform(
        array_distinct(dedup_keys), lambda line: substring_index(line, "\n", 1)
    )


def top_ngram(tokens: Column, n: int) -> Column:
    """Return the most frequent n-gram as a struct of ``gram`` and its ``share`` of all n-grams.

    Ties are broken by code point order. Returns null if there are fewer than `n` tokens.
    """

    def sorted_ngrams(token_array: Column) -> Column:
        ngram_count = size(token_array) - (n - 1)
        ngrams = F.slice(token_array, 1, ngram_count)
        for start in range(2, n + 1):
            next_tokens = F.slice(token_array, start, ngram_count)
            ngrams = zip_with(ngrams, next_tokens, lambda a, b: concat(a, lit(" "), b))
        return when(ngram_count > 0, sort_array(ngrams))

    def most_frequent(ngrams: Column) -> Column:
        # In a sorted array, a value occurs more than k times iff two elements k apart are equal.
        max_count = aggregate(
            sequence(lit(0), size(ngrams) - 1),
            lit(1),
            lambda k, i: when(get(ngrams, i) == get(ngrams, i - k), k + 1).otherwise(k),
        )
        return when(
            ngrams.isNotNull(), bind(max_count, lambda k: first_with_count(ngrams, k))
        )

    def first_with_count(ngrams: Column, count: Column) -> Column:
        candidates = F.filter(
            ngrams, lambda ngram, i: ngram == get(ngrams, i + count - 1)
        )
        return struct(
            candidates[0].alias("gram"), (count / size(ngrams)).alias("share")
        )

    return bind(bind(tokens, sorted_ngrams), most_frequent)


def extract_letter_tokens(text: Column) -> Column:
    """Split text into lowercased tokens of consecutive Unicode letters."""
    return array_remove(split(lower(text), r"\P{L}+"), "")


def padded_trigrams(run: Column) -> Column:
    """Return the character trigrams of a letter token padded with ``_`` on both sides."""
    return regexp_extract_all(concat(lit("_"), run, lit("_")), lit("(?=(...))."), 1)
