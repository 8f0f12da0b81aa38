"""Extract a one-line failure reason from a streaming query's error message."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for Unicode whitespace and an exception line prefix such as `a.b.ValueError:`.
_WHITE_SPACE = r"\p{Z}\t-\r\x1c-\x1f\x85"
_EXCEPTION_NAME = r"[\p{L}\p{N}_][\p{L}\p{N}_.]*Error:"


def failure_reason(error_text: Column) -> Column:
    """Return the last exception line, trimmed, or the unmodified first line if there is none.

    Streaming errors are wrapped in several layers of exceptions, with the root cause last.
    """
    pattern = rf"(?:\A|[\r\n])[{_WHITE_SPACE}&&[^\r\n]]*+({_EXCEPTION_NAME}[^\r\n]*)"
    last_match = F.try_element_at(
        F.regexp_extract_all(error_text, F.lit(pattern)), F.lit(-1)
    )
    return F.coalesce(
        F.regexp_extract(last_match, rf"(?s)\A.*[^{_WHITE_SPACE}]", 0),
        F.regexp_extract(error_text, r"\A[^\r\n]*", 0),
    )
