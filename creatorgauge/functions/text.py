"""Text cleaning and parsing for member input (profile links, interests) and creator captions."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    translate,
    when,
)

from creatorgauge.functions import ColumnOrName, as_column

PROFILE_HOST = "gram.example"

# Default for members with no declared interests: beauty.
DEFAULT_INTEREST = "뷰티"
INTEREST_SEPARATOR = "@"

# The shop's interest codes and their Korean display names, replaced as substrings in this order.
INTEREST_NAMES = (
    ("BABY/KIDS", "베이비/키즈"),
    ("BEAUTY", "뷰티"),
    ("FASHION", "패션"),
    ("FOOD", "푸드"),
    ("HEALTHY", "헬시"),
    ("HOME/LIVING", "홈/리빙"),
    ("SERVICE", "서비스"),
    ("SPORT", "스포츠"),
    ("TEST 카테고리.. TEST", "뷰티"),
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def extract_handle(text: ColumnOrName, host: str = PROFILE_HOST) -> Column:
    """Extract the handle from a profile URL on `host`, falling back to the stripped text."""
    url_handle = regexp_extract(text, re.escape(host) + "/([^/]+)", 1)
    return coalesce(nullif(url_handle, lit("")), strip(text))


def normalise_handle(text: ColumnOrName, host: str = PROFILE_HOST) -> Column:
    """Return the `extract_handle` result in lowercase, without a leading `@`, query string or fragment."""
    return strip(
        regexp_extract(extract_handle(lower(text), host.lower()), r"\A@?([^?#]*)", 1)
    )


def translate_interests(raw_interests: ColumnOrName) -> Column:
    """Translate a member's interest codes to Korean, using the default for a null or blank list."""
    raw_interests = as_column(raw_interests)
    interests = when(raw_interests.rlike(r"(?U)\S"), raw_interests).otherwise(
        DEFAULT_INTEREST
    )
    for code, name in INTEREST_NAMES:
        interests = replace(interests, lit(code), lit(name))
    return interests


def primary_interest(interests: ColumnOrName) -> Column:
    """Return the first listed interest, which may be empty, or the default if the list is null."""
    return coalesce(
        substring_index(interests, INTEREST_SEPARATOR, 1), lit(DEFAULT_INTEREST)
    )


def extract_mentions(caption: ColumnOrName) -> Column:
    """Extract all handles mentioned with `@` in a caption."""
    return regexp_extract_all(caption, lit("@([A-Za-z0-9._]+)"), 1)


def extract_hashtags(caption: ColumnOrName) -> Column:
    """Extract all hashtags from a caption, without the leading `#`."""
    return regexp_extract_all(caption, lit(r"#([\p{L}\p{M}\p{N}_]+)"), 1)


def extract_normalised_hashtags(caption: ColumnOrName) -> Column:
    """Extract the distinct hashtags from a caption, lowercasing ASCII letters only.

    Unlike in `extract_hashtags`, a non-decimal numeric character such as ² or ½ ends a hashtag.
    """
    raw_tags = regexp_extract_all(caption, lit(r"#([\p{L}\p{M}\p{Nd}_]+)"), 1)
    return array_distinct(
        transform(
            raw_tags, lambda tag: translate(tag, ascii_uppercase, ascii_lowercase)
        )
    )


def tokenise_caption(caption: ColumnOrName) -> Column:
    """Split a caption into words, hashtags and emoji. Mentions are skipped because they name people, not topics."""
    tokens = regexp_extract_all(
        caption, lit(r"@[A-Za-z0-9._]+|(#?[\p{L}\p{M}\p{N}]+|\p{So})"), 1
    )
    return array_remove(tokens, "")
