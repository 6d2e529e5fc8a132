"""Recommended articles: never read before, and better than the most read ones where readers have tastes."""

from __future__ import annotations

import random

import numpy as np

from clickstack import runs
from clickstack.plans.behavior import identified_views
from clickstack.sources import tables


def test_recommendations_are_unread_and_complete(spark, odd):
    views = identified_views(tables.user_behaviors(spark, odd)).select("appName", "userId", "newsId").distinct().collect()
    read, articles = {}, {v.newsId for v in views}
    for v in views:
        read.setdefault((v.appName, v.userId), set()).add(v.newsId)
    offered = {}
    for r in runs.article_recommendations(spark, odd).collect():
        offered.setdefault((r.appName, r.userId), {})[r.place] = r.newsId
    assert set(offered) == {v for v, seen in read.items() if seen != articles}
    for visitor, places in offered.items():
        wanted = min(10, len(articles - read[visitor]))
        assert sorted(places) == list(range(1, wanted + 1))
        assert len(set(places.values()) - read[visitor]) == wanted
