"""Column expressions for labels, implemented with built-in Spark functions only.

Matching uses a label's *key*: its ASCII letters and digits, with case preserved. A null input
label is treated as an empty string, and labels are never trimmed or case-folded.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    call_function,
    coalesce,
    col,
    contains,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    startswith,
    substr,
    substring,
    try_divide,
    when,
)

# Manual labels that mean "no matching dictionary entry". The first is the canonical output value.
CATCH_ALL_LABELS = ("ALL OTHER", "ALL_OTHER")
CATCH_ALL = CATCH_ALL_LABELS[0]

# Regex character classes used to build keys and shape features.
NON_KEY_CHARACTER = "[^0-9A-Za-z]"
SPECIAL_CHARACTER = "[^0-9A-Za-z ]"
DIGIT = "[0-9]"


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def label_or_empty(label: Column | str) -> Column:
    """Return the label, replacing null with an empty string."""
    return coalesce(label, lit(""))


def label_key(label: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits from the label."""
    return regexp_replace(label_or_empty(label), NON_KEY_CHARACTER, "")


def label_length(label: Column | str) -> Column:
    """Return the label length in code points."""
    return length(label_or_empty(label)).cast("long")


def has_digit(label: Column | str) -> Column:
    """Return 1 if the label contains an ASCII digit, else 0."""
    return label_or_empty(label).rlike(DIGIT).cast("long")


def has_special_char(label: Column | str) -> Column:
    """Return 1 if the label contains anything other than ASCII letters, ASCII digits and spaces, else 0."""
    return label_or_empty(label).rlike(SPECIAL_CHARACTER).cast("long")


def is_catch_all(label: Column | str) -> Column:
    """Return whether the label exactly matches a catch-all spelling, or null for a null label."""
    return to_column(label).isin(*CATCH_ALL_LABELS)


def normalize_catch_all(label: Column | str) -> Column:
    """Replace any catch-all spelling with the canonical one, leaving other labels unchanged."""
    return when(is_catch_all(label), CATCH_ALL).otherwise(to_column(label))


def remove_spaces(label: Column | str) -> Column:
    return replace(label, lit(" "), lit(""))


def labels_match(left: Column | str, right: Column | str) -> Column:
    """Return whether two labels are equal ignoring spaces. Case and punctuation are significant."""
    return remove_spaces(left) == remove_spaces(right)


def is_correct_label(predicted: Column | str, expected: Column | str) -> Column:
    """Compare a final label to the manual one, ignoring spaces and catch-all spelling; null if either is null."""
    return labels_match(normalize_catch_all(predicted), normalize_catch_all(expected))


def ngram_starts(key: Column | str, size: int) -> Column:
    """Return the 1-based start positions of the n-grams of length ``size``, or null if ``key`` is too short."""
    return when(length(key) >= size, sequence(lit(1), length(key) - (size - 1)))


def ngrams(key: Column | str, size: int) -> Column:
    """Return all character n-grams of length ``size`` in order, including duplicates."""
    return regexp_extract_all(key, lit(f"(?=(.{{{size}}}))"), 1)


def distinct_ngrams(key: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``, in order of first occurrence."""
    return array_distinct(ngrams(key, size))


def common_prefix(left: Column | str, right: Column | str) -> Column:
    """Find the longest common prefix of two keys using binary search."""
    left, right = to_column(left).cast("binary"), to_column(right).cast("binary")

    def extend_prefix(prefix: Column, exponent: Column) -> Column:
        candidate = substring(left, 1, length(prefix) + F.pow(2, exponent).cast("int"))
        return when(startswith(right, candidate), candidate).otherwise(prefix)

    return aggregate(
        sequence(floor(log2(length(left) + 1)), lit(0)), lit(b""), extend_prefix
    ).cast("string")


def longest_common_substring(left: Column | str, right: Column | str) -> Column:
    """Find the longest common substring of two keys, breaking ties by earliest position in ``left``.

    The best match can grow by at most one character per end position, so one ``contains`` per
    position is enough. Keys are ASCII, so casting to binary allows slicing without a scan.
    """
    left, right = to_column(left).cast("binary"), to_column(right).cast("binary")

    def extend_match(best: Column, end: Column) -> Column:
        candidate = substr(left, end - length(best), length(best) + 1)
        return when(contains(right, candidate), candidate).otherwise(best)

    end_positions = sequence(lit(1), greatest(length(left), lit(1)))
    return aggregate(end_positions, lit(b""), extend_match).cast("string")


def character_mask(key: Column | str) -> Column:
    """Encode a key's character set as a bitmask, with one bit for each of the 62 possible characters."""

    def char_to_bit(char: Column) -> Column:
        code = F.ascii(char)
        bit_index = code - when(code >= ord("a"), 61).when(
            code >= ord("A"), 55
        ).otherwise(48)
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return aggregate(
        distinct_ngrams(key, 1),
        lit(0).cast("long"),
        lambda mask, char: mask.bitwiseOR(char_to_bit(char)),
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator so that any similarity with an empty key is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
