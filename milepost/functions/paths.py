"""Extract metadata from source file paths: ``<folders>/<domain>_<delivery date>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINEAGE_COLUMNS = (
    "source_file_name",
    "source_relative_path",
    "source_parent_folder",
    "domain_name",
    "reference_date",
)

# Partition column for the silver layer, computed by ``file_key``.
FILE_KEY = "source_file_key"


def relative_path(uri: Column, root: str) -> Column:
    """Return a file URI's decoded path relative to ``root``, an absolute path without a scheme."""
    depth = len([component for component in root.split("/") if component])
    encoded_path = F.regexp_replace(
        uri, rf"^[^/]*+(?://[^/]*+)?/(?:[^/]++/){{{depth}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def domain_name(path: Column) -> Column:
    """Return the file name up to its last underscore, or an empty string if it has none."""
    return F.regexp_extract(file_name(path), "(?s)^(.*)_", 1)


def delivery_date(path: Column) -> Column:
    """Return the part of the file stem after the last underscore, as an unvalidated string."""
    return F.regexp_replace(F.substring_index(file_name(path), "_", -1), r"\.csv\z", "")


def lineage(path: Column, root_name: str) -> dict[str, Column]:
    """Build lineage columns from a relative path; top-level files use ``root_name`` as parent."""
    parent = F.coalesce(
        F.try_element_at(F.split(path, "/"), F.lit(-2)), F.lit(root_name)
    )
    values = (file_name(path), path, parent, domain_name(path), delivery_date(path))
    return dict(zip(LINEAGE_COLUMNS, values, strict=True))


def path_order(path: Column | str) -> Column:
    """Return a sort key that compares paths by component, so ``a/x`` precedes ``a-1/x``."""
    return F.split(path, "/")


def file_key(path: Column) -> Column:
    """Build a unique, readable partition key for a source file, short regardless of path depth."""
    sanitized_name = F.regexp_replace(
        F.substring(file_name(path), -80, 80), r"[^\w.]", "_"
    )
    return F.concat_ws("-", sanitized_name, F.md5(path))
