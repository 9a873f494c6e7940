"""The half-star rating scale."""

from __future__ import annotations

from pyspark.sql import Column

# The valid ratings: 0.5 to 5 stars in half-star steps.
HALF_STAR_SCALE = (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)

# Text of a valid half-star rating: digits, optionally '.' and more digits,
# whose value is one of HALF_STAR_SCALE ("4", "4.0", "04.50", "0.5").
HALF_STAR_BODY = r"0*(?:[1-5](?:\.0+)?|[0-4]\.50*)"
HALF_STAR_TEXT = "^" + HALF_STAR_BODY + r"\z"


def is_half_star(rating: Column) -> Column:
    """True when the rating is exactly on the scale, false off it, null for a null rating.

    A plain ``IN`` list, so as a filter it reaches the Parquet scan.
    """
    return rating.isin(*HALF_STAR_SCALE)


def is_off_scale(rating: Column) -> Column:
    """True for a null rating or one off the half-star scale (NaN included)."""
    return rating.isNull() | ~rating.isin(*HALF_STAR_SCALE)
