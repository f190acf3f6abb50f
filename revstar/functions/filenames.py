"""File-name rules for landed review files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revstar.functions.columns import col

# Prefix a metadata dump carries in front of its category name.
META_PREFIX = "meta_"
# Hex digits of the content hash that prefix a versioned file name.
VERSION_PREFIX_HEX = 8


def category_from_filename(name: Column | str) -> Column:
    """Raw-table category of a file name.

    Drops one trailing ``.gz``, any directory part and the last extension,
    removes every ``meta_`` (case-sensitive) and lower-cases the rest; an empty
    result gives ``unknown``. ``Gift_Cards.jsonl.gz`` gives ``gift_cards``.
    """
    no_gz = F.regexp_replace(col(name), r"\.gz$", "")
    base = F.substring_index(no_gz, "/", -1)
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    category = F.lower(F.replace(stem, F.lit(META_PREFIX), F.lit("")))
    return F.when(category == "", F.lit("unknown")).otherwise(category)


def versioned_name(file_hash: Column | str, filename: Column | str) -> Column:
    """``<first 8 hex of the hash>_<file name>``, the name a version lands under."""
    return F.concat(F.substring(col(file_hash), 1, VERSION_PREFIX_HEX), F.lit("_"), col(filename))


def unversioned_name(path: Column | str) -> Column:
    """File name of a landed path without its directory and hash prefix."""
    base = F.substring_index(col(path), "/", -1)
    return F.regexp_replace(base, r"^[0-9a-f]{%d}_" % VERSION_PREFIX_HEX, "")
