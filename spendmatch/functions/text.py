"""Text comparison helpers. Names from planners and the ad server can differ in case and padding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGEST_BYTES = 16


def normalize_text(text: Column | str) -> Column:
    """Normalize a name or code for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def equals_normalized(text: Column | str, value: str) -> Column:
    """Check whether the text equals ``value`` after normalizing both. Return null if the text is null."""
    return normalize_text(text) == normalize_text(F.lit(value))


def digest(*cols: Column | str) -> Column:
    """Compute a null-safe SHA-256 hash, truncated to 128 bits, to shuffle instead of columns that are only compared."""
    strings = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    length_prefixed = (
        F.coalesce(
            F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")
        )
        for s in strings
    )
    return F.substring(
        F.unhex(F.sha2(F.concat(*length_prefixed), 256)), 1, DIGEST_BYTES
    )


def extract_distinct_words(text: Column | str) -> Column:
    """Extract the distinct, lowercased alphanumeric tokens from a name as a sorted array."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.sort_array(
        F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))
    )
