"""K-means segments: well-separated groups, cluster numbering and the nearest-mean law."""

from __future__ import annotations

from decimal import Decimal

import pytest

from clickstack.operators import segmentation


def _sales(spark, points):
    return spark.createDataFrame(
        [(f"L{i}", q, Decimal(a)) for i, (q, a) in enumerate(points)],
        "locationid string, totalqty bigint, totalamount decimal(28,2)")


def test_separated_groups_numbered_by_amount(spark):
    pts = [(1, "10"), (2, "11"), (100, "1000"), (101, "1001"), (1000, "10000"), (1001, "10001")]
    features = segmentation.assemble_features(_sales(spark, pts))
    fitted = segmentation.fit(features)
    labels = {r.locationid: r.prediction for r in segmentation.assign(features, fitted).collect()}
    assert [labels[f"L{i}"] for i in range(6)] == [0, 0, 1, 1, 2, 2]
    centres = segmentation.centres_frame(spark, fitted, segmentation.assign(features, fitted)).collect()
    assert [r.size for r in centres] == [2, 2, 2]
    assert [r.amount_centre for r in centres] == sorted(r.amount_centre for r in centres)


def test_fewer_distinct_points_give_fewer_segments(spark):
    features = segmentation.assemble_features(_sales(spark, [(1, "1"), (1, "1"), (5, "5")]))
    fitted = segmentation.fit(features)
    assert len(fitted.centres) <= 2
    assert {r.prediction for r in segmentation.assign(features, fitted).collect()} <= {0, 1}


def test_equally_near_centres_give_the_lower_number(spark):
    features = segmentation.assemble_features(_sales(spark, [(1, "0"), (2, "0"), (3, "0")]))
    segments = segmentation.Segmentation([(0.0, 0.0), (2.0, 0.0), (4.0, 0.0)])
    rows = segmentation.assign(features, segments).collect()
    assert {r.locationid: r.prediction for r in rows} == {"L0": 0, "L1": 1, "L2": 1}


def test_centres_do_not_depend_on_partitioning(spark):
    points = [(i * 37 % 101, str(i * i % 977)) for i in range(300)]
    features = segmentation.assemble_features(_sales(spark, points))
    few, many = (segmentation.fit(features.repartition(n), seed=1).centres for n in (3, 16))
    assert [x for c in few for x in c] == pytest.approx([x for c in many for x in c])


def test_null_total_fails(spark):
    df = spark.createDataFrame([("L1", None, Decimal("1.00"))],
                               "locationid string, totalqty bigint, totalamount decimal(28,2)")
    with pytest.raises(Exception):
        segmentation.fit(segmentation.assemble_features(df))


def test_rows_nearest_to_own_segment_mean(spark, sf001):
    from clickstack import runs

    rows = runs.location_segments(spark, sf001).collect()
    groups: dict[int, list] = {}
    for r in rows:
        groups.setdefault(r.prediction, []).append((float(r.totalqty), float(r.totalamount)))
    means = {k: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for k, v in groups.items()}
    for r in rows:
        point = (float(r.totalqty), float(r.totalamount))
        dist = {k: (point[0] - m[0]) ** 2 + (point[1] - m[1]) ** 2 for k, m in means.items()}
        assert dist[r.prediction] <= min(dist.values()) + 1e-6
    assert len(rows) == len({r.locationid for r in rows})
