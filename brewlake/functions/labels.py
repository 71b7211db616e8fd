"""Display labels used by the serving and ops queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c) -> Column:
    """First character upper-cased, the rest lower-cased ('FAILED' -> 'Failed')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def title_words(c) -> Column:
    """In every run of non-space characters, the first character upper-cased and
    the rest lower-cased; a hyphen does not start a new word."""
    return F.initcap(_col(c))


def stage_label(c) -> Column:
    """'' and 'n/a' give 'Pipeline'; else underscores become spaces, words are
    title-cased and 'Pyspark' is written 'PySpark'."""
    c = _col(c)
    label = F.replace(title_words(F.translate(c, "_", " ")), F.lit("Pyspark"), F.lit("PySpark"))
    return F.when(c.isNull(), F.lit(None)).when(c.isin("", "n/a"), F.lit("Pipeline")).otherwise(label)


def check_status_label(c) -> Column:
    """'pass' -> 'Passed', 'fail' -> 'Failed'; other values unchanged."""
    c = _col(c)
    return F.when(c == "pass", F.lit("Passed")).when(c == "fail", F.lit("Failed")).otherwise(c)


def run_status_label(c) -> Column:
    """'success' -> 'Success', 'failed' -> 'Failed'; other values unchanged."""
    c = _col(c)
    return F.when(c == "success", F.lit("Success")).when(c == "failed", F.lit("Failed")).otherwise(c)


def yes_no(c) -> Column:
    """true -> 'yes', false -> 'no', null stays null."""
    c = _col(c)
    return F.when(c, F.lit("yes")).when(~c, F.lit("no"))
