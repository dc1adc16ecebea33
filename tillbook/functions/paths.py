"""Column functions for parsing `/`-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, substring_index, when


def file_name(path: Column) -> Column:
    """Return the text after the last `/`."""
    return substring_index(path, "/", -1)


def folder(path: Column) -> Column:
    """Return the text before the last `/`, or an empty string if there is none."""
    return left(path, length(path) - length(file_name(path)) - 1)


def extension(name: Column) -> Column:
    """Return the file extension, including the dot. Leading dots, as in `.nomedia`, are ignored."""
    has_extension = name.rlike(r"[^.]\.")
    return when(
        has_extension, concat(lit("."), substring_index(name, ".", -1))
    ).otherwise("")


def stem(name: Column) -> Column:
    """Return the file name without its extension."""
    return left(name, length(name) - length(extension(name)))


def to_file_url(path: Column) -> Column:
    """Convert a local path to a `file:///` URL. The path is not URL-encoded."""
    return concat(lit("file:///"), path)
