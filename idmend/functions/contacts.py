"""Column expressions for normalizing user-entered contact details and measuring string similarity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_customer_id() -> Column:
    """Trim and lowercase the customer id so variants from different senders match; null if the result is empty."""
    return _null_if_empty(F.lower(F.trim("customer_id")))


def normalize_email() -> Column:
    """Trim and lowercase the email; null if the result is empty."""
    return _null_if_empty(F.lower(F.trim("email")))


def normalize_phone() -> Column:
    """Strip non-digit characters from the phone number; null if the result is empty."""
    return _null_if_empty(F.regexp_replace("phone", "[^0-9]", ""))


def normalize_text(text: Column) -> Column:
    """Lowercase the text, collapse non-alphanumeric runs to single spaces and trim; null if the result is empty."""
    return _null_if_empty(
        F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    )


def normalize_name() -> Column:
    """Normalize the full name, reordering "Family, Given" to "given family"."""
    return normalize_text(
        F.regexp_replace("full_name", r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    )


def trigrams(text: Column) -> Column:
    """Extract the distinct code point trigrams in a single pass, regardless of text length."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements; null if both are empty."""

    def compute_similarity(pair: Column) -> Column:
        intersection_size = F.size(F.array_intersect(pair["left"], pair["right"]))
        return F.try_divide(
            intersection_size,
            F.size(pair["left"]) + F.size(pair["right"]) - intersection_size,
        )

    # Bind the arrays to a lambda variable so each is evaluated only once per use of the result.
    return F.transform(
        F.array(F.struct(left.alias("left"), right.alias("right"))), compute_similarity
    )[0]
