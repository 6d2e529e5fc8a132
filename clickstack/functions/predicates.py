"""Row predicates of the behaviour reports.

Codes are compared as exact text: ``' 1'``, ``'1.0'`` and ``'01'`` are not the
code ``'1'``, and ``'Reader-App'`` is not ``'reader-app'``.  Every literal is a
string so that Spark never coerces the column to a number.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event type code of an article view.
VIEW_EVENT = "1"
# User id that marks an anonymous visitor.
ANONYMOUS_USER = "-1"
# Reading channel codes: official account, friend chat, group, friends feed, Android app, iOS app.
CHANNEL_CODES = ("0", "1", "2", "3", "4", "5")


def text_equals(column: str | Column, value: str) -> Column:
    """Exact text equality; null never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return col == F.lit(value).cast("string")


def is_view(column: str = "eventType") -> Column:
    return text_equals(column, VIEW_EVENT)


def known_user(column: str = "userId") -> Column:
    """A user that is present and not the anonymous sentinel; ``''`` is a user."""
    return F.col(column).isNotNull() & (F.col(column) != F.lit(ANONYMOUS_USER))


def has_item(column: str = "newsId") -> Column:
    return F.col(column).isNotNull()


def all_present(*columns: str) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def in_codes(column: str, codes: Iterable[str] = CHANNEL_CODES) -> Column:
    """Membership in a list of text codes, compared exactly."""
    return F.col(column).isin([str(c) for c in codes])


def identified_view() -> Column:
    """An article view of a known item by a known user."""
    return is_view() & has_item() & known_user()


def channel_view(app: str) -> Column:
    """An article view of one app, naming an item and a known reading channel (anonymous users count)."""
    return text_equals("appName", app) & is_view() & has_item() & in_codes("readFrom")


def matches_example(example: Mapping[str, object]) -> Column:
    """Every named field equals its value (or one of a list of values); a null field never matches.

    The result is never null, so ``~matches_example(...)`` keeps rows whose
    fields are null.
    """
    cond = F.lit(True)
    for name, value in example.items():
        if isinstance(value, (list, tuple, set, frozenset)):
            cond = cond & F.col(name).isin(list(value))
        else:
            cond = cond & (F.col(name) == F.lit(value))
    return F.coalesce(cond, F.lit(False))
