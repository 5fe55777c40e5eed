"""Text cleaning expressions, all evaluated JVM-side inside whole-stage codegen
where Spark allows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the history export's reader treats as a missing value, matched exactly
# (case and surrounding spaces count): the empty string and the default NA
# tokens of the pandas CSV reader.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters Python's str.strip() removes: Unicode separators, the ASCII
# controls \t \n \v \f \r, the file/group/record/unit separators and NEL.
UNICODE_SPACE_CLASS = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]"

# A "letter run" for Python-style title case, and a "word run" of letters and
# decimal digits for SQL-style INITCAP.
LETTER_RUN = r"\p{L}"
WORD_RUN = r"\p{L}\p{Nd}"


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str) -> Column:
    """NULL for NULL, empty or NA-token text; other text unchanged."""
    c = as_col(c)
    return F.when(~c.isin(*NA_TOKENS), c)


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    pattern = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
    return F.regexp_replace(as_col(c), pattern, "")


def _capitalize_runs(c: Column, run_class: str) -> Column:
    """Upper-case the first character of every run of ``run_class`` characters
    and lower-case the rest of the run; other characters stay."""
    pieces = F.regexp_extract_all(c, F.lit(f"([{run_class}]+|[^{run_class}]+)"), 1)
    cased = F.transform(
        pieces,
        lambda w: F.when(
            w.rlike(f"^[{run_class}]"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.array_join(cased, "")


def python_title(c: Column | str) -> Column:
    """Strip Unicode whitespace, then title-case every run of letters.

    'r&d' -> 'R&D', 'b2b sales' -> 'B2B Sales', '3rd line' -> '3Rd Line'.
    """
    return _capitalize_runs(strip_unicode_space(c), LETTER_RUN)


def sql_initcap(c: Column | str) -> Column:
    """Trim spaces (U+0020 only), then capitalise every run of letters and digits.

    'b2b sales' -> 'B2b Sales', '3rd line' -> '3rd Line', 'IT' -> 'It'.
    """
    return _capitalize_runs(F.trim(as_col(c)), WORD_RUN)


def clean_job_id(c: Column | str) -> Column:
    """Trim spaces and drop one trailing '.0'; an empty id becomes NULL."""
    trimmed = F.regexp_replace(F.trim(as_col(c)), r"\.0$", "")
    return F.when(trimmed != "", trimmed)


def url_stem(c: Column | str) -> Column:
    """A posting URL without its query string (everything from the first '?')."""
    return F.substring_index(as_col(c), "?", 1)
