"""Column expressions that derive names from the paths of delivered files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_SUFFIX = ".zip"


def is_archive(path_col: str = "path") -> Column:
    """Return whether the path ends in `.zip`; `x.ZIP` and `x.zip.partial` do not match."""
    return F.col(path_col).endswith(ARCHIVE_SUFFIX)


def base_name(path_col: str = "path") -> Column:
    """Return the part of the path after the last slash, or the whole path if it has none."""
    return F.substring_index(path_col, "/", -1)


def folder_name(path_col: str = "path") -> Column:
    """Return the part of the path before the last slash, or an empty string if it has none."""
    return F.regexp_extract(path_col, "(?s)^(.*)/", 1)


def source_name(path_col: str = "path", member_name_col: str = "member_name") -> Column:
    """Build the source name stored with each ingested row: `<archive base name>/<member name>`."""
    return F.concat(base_name(path_col), F.lit("/"), F.col(member_name_col))


def storage_key(name: Column) -> Column:
    """Return `name` if it is a safe directory name, otherwise a sanitized prefix and a digest.

    Names that are empty, very long, contain slashes or differ only in case all get distinct keys.
    """
    prefix = F.substring(F.regexp_replace(name, "[^A-Za-z0-9_]", ""), 1, 40)
    hashed_name = F.concat_ws(
        "-", F.lit("t"), prefix, F.substring(F.sha2(name, 256), 1, 32)
    )
    return F.when(name.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), name).otherwise(hashed_name)
