"""Distance and nearest-centroid expressions for 2-D points.

Centroid sets in k-means are small and replaced whole every round, so they are
handed to the expressions as Python values and become literals in the plan:
each point is assigned in one projection, with no join and no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite double. Only distances strictly below it qualify, so NaN and
# infinite distances never win.
MAX_FINITE = sys.float_info.max

# Above this many centroids the unrolled expression is slower than comparing
# Arrow batches of points with all centroids at once, so assignment switches to
# that operator (see ``tallykit.operators.kmeans``).
MAX_INLINE_CENTROIDS = 16

Centroid = tuple[int, float, float]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance(x: Column | str, y: Column | str, cx: Column | float, cy: Column | float) -> Column:
    """Euclidean distance ``sqrt(dx*dx + dy*dy)`` in double precision."""
    dx = _col(x) - (cx if isinstance(cx, Column) else F.lit(float(cx)))
    dy = _col(y) - (cy if isinstance(cy, Column) else F.lit(float(cy)))
    return F.sqrt(dx * dx + dy * dy)


def sorted_centroids(centroids: Sequence[Sequence]) -> list[Centroid]:
    """Centroid rows as ``(id, x, y)`` tuples ordered by id, then position."""
    rows = [(int(c[0]), float(c[1]), float(c[2])) for c in centroids]
    return sorted(rows, key=lambda r: (r[0], repr(r[1]), repr(r[2])))


def nearest(x: Column | str, y: Column | str, centroids: Sequence[Sequence]) -> Column:
    """``struct(dist, id)`` of the nearest centroid, or null when none qualifies.

    Only distances below the largest finite double qualify. Structs compare
    field by field, so ``least`` picks the smallest distance and, among equal
    distances, the smallest id. Rows sharing an id are separate candidates.
    """
    cents = sorted_centroids(centroids)
    if len(cents) > MAX_INLINE_CENTROIDS:
        raise ValueError(f"{len(cents)} centroids exceed the inline limit of {MAX_INLINE_CENTROIDS}")
    if not cents:
        return F.lit(None).cast("struct<dist:double,id:int>")
    candidates = []
    for cid, cx, cy in cents:
        d = distance(x, y, cx, cy)
        candidates.append(F.when(d < F.lit(MAX_FINITE),
                                 F.struct(d.alias("dist"), F.lit(cid).cast("int").alias("id"))))
    return candidates[0] if len(candidates) == 1 else F.least(*candidates)


def nearest_id(x: Column | str, y: Column | str, centroids: Sequence[Sequence]) -> Column:
    """Id of the nearest qualifying centroid, ``-1`` when none qualifies."""
    return F.coalesce(nearest(x, y, centroids)["id"], F.lit(-1)).cast("int")
