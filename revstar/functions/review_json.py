"""Parsing landed JSON lines into the raw review schema.

A line is parsed once into a Variant; every field is then a typed path
lookup. A Variant tells an absent key (SQL NULL) from an explicit JSON null,
which the loader's defaults depend on: absent votes mean 0, absent verified
flag means false and absent images mean ``[]``, while an explicit null stays
NULL (``null`` for images).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revstar.functions.columns import col, review_time_from_millis

# Characters JSON treats as white space around a value.
JSON_WHITESPACE = " \t\r\n"

# The parser recurses for each level of nesting, so a deeper line would overflow its
# stack and end the executor. Writing JSON back takes more of the stack.
MOST_LEVELS, MOST_WRITTEN_LEVELS = 1300, 1000
JSON_OPTIONS = {"maxStringLen": str(2**31 - 1), "maxNestingDepth": str(MOST_LEVELS),
                "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Times that a calendar date between the years 1 and 9999 can hold, as epoch milliseconds.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

# Reasons a non-blank line keeps its file from loading.
MALFORMED = "malformed"
MISSING_USER_ID = "missing_user_id"

# Review-key modes: the loader's own (one row per user and category) and one
# row per review (hash of user, product and time).
USER_KEY = "user"
REVIEW_KEY = "review"


def parse_line(line: Column | str) -> Column:
    """Variant of the line, or NULL when it is not exactly one JSON value.

    The parser ignores what follows the first value. The line is therefore parsed as the first
    item of a list whose second item is the line's own MD5, which the line cannot hold.
    """
    end = F.md5(col(line))
    pair = F.from_json(F.concat(F.lit("["), col(line), F.lit(',"'), end, F.lit('"]')), "variant", JSON_OPTIONS)
    return F.when(F.try_variant_get(pair, "$[1]", "string") == end, F.try_variant_get(pair, "$[0]", "variant"))


def is_blank(line: Column | str) -> Column:
    """Empty or white space only (a NULL line counts as blank)."""
    return F.coalesce(col(line).rlike(r"^\s*$"), F.lit(True))


def is_json_object(line: Column | str, parsed: Column) -> Column:
    """The line holds exactly one JSON object."""
    trimmed = F.btrim(col(line), F.lit(JSON_WHITESPACE))
    return (parsed.isNotNull() & trimmed.startswith("{") & trimmed.endswith("}"))


def field(parsed: Column, key: str, type_name: str) -> Column:
    """Value at ``$.key`` cast to ``type_name``; NULL when absent, null or not castable."""
    return F.try_variant_get(parsed, f"$.{key}", type_name)


def is_present(parsed: Column, key: str) -> Column:
    """The key exists in the object, even with a JSON null value."""
    return F.try_variant_get(parsed, f"$.{key}", "variant").isNotNull()


def user_id(parsed: Column) -> Column:
    """The reviewer id of a parsed line."""
    return field(parsed, "user_id", "string")


def line_problem(line: Column | str, parsed: Column) -> Column:
    """NULL for a loadable or blank line, else why the line blocks its file."""
    return (F.when(is_blank(line), F.lit(None).cast("string"))
            .when(~is_json_object(line, parsed), F.lit(MALFORMED))
            .when(user_id(parsed).isNull(), F.lit(MISSING_USER_ID))
            .otherwise(F.lit(None).cast("string")))


def review_hash_key(user: Column, asin: Column, millis: Column) -> Column:
    """32-hex MD5 of ``user_id|asin|timestamp``; NULL parts contribute empty text."""
    return F.md5(F.concat(F.coalesce(user, F.lit("")), F.lit("|"),
                          F.coalesce(asin, F.lit("")), F.lit("|"),
                          F.coalesce(millis.cast("string"), F.lit(""))))


def images_json(line: Column | str, parsed: Column) -> Column:
    """The images of a line as JSON text, ``[]`` without any. Those of a line with brackets enough to
    nest deeper than can be written back become ``null``."""
    text = col(line)
    brackets = F.octet_length(text) - F.octet_length(F.replace(F.replace(text, F.lit("["), F.lit("")), F.lit("{"), F.lit("")))
    images = F.try_variant_get(parsed, "$.images", "variant")
    return F.when(images.isNull(), "[]").when(brackets <= MOST_WRITTEN_LEVELS, F.to_json(images)).otherwise("null")


def review_columns(line: Column | str, parsed: Column, review_key: str = USER_KEY) -> list[Column]:
    """Raw review columns of a line, in raw-table order, without the load stamp, source file
    and category. A time that no calendar date can hold stays a number only."""
    uid = user_id(parsed)
    asin = field(parsed, "asin", "string")
    millis = field(parsed, "timestamp", "bigint")
    if review_key == USER_KEY:
        key = uid
    elif review_key == REVIEW_KEY:
        key = review_hash_key(uid, asin, millis)
    else:
        raise ValueError(f"unknown review_key {review_key!r}")
    votes = (F.when(~is_present(parsed, "helpful_vote"), F.lit(0))
             .otherwise(field(parsed, "helpful_vote", "int")))
    verified = (F.when(~is_present(parsed, "verified_purchase"), F.lit(False))
                .otherwise(field(parsed, "verified_purchase", "boolean")))
    return [
        key.alias("review_id"),
        asin.alias("asin"),
        field(parsed, "parent_asin", "string").alias("parent_asin"),
        uid.alias("user_id"),
        field(parsed, "reviewer_name", "string").alias("reviewer_name"),
        field(parsed, "text", "string").alias("review_text"),
        field(parsed, "rating", "double").alias("overall_rating"),
        field(parsed, "title", "string").alias("summary"),
        millis.alias("unix_review_time"),
        review_time_from_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis)).alias("review_time"),
        votes.alias("helpful_vote"),
        verified.alias("verified_purchase"),
        images_json(line, parsed).alias("images"),
    ]
