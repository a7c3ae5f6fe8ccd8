"""Python hooks give the same results as the built-in steps."""

from __future__ import annotations

import pytest

from tallykit.plans import kmeans_jobs as kj
from tallykit.plans import text_jobs as tj
from tallykit.plans import udf_jobs as uj
from tests.conftest import assert_same

CASES = [
    (uj.udtf_tokenize, tj.TOKENIZE_SPACE_SQL),
    (uj.udf_row_map, kj.CENTROID_UPDATE_SQL),
    (uj.udf_side_table, kj.NEAREST_CENTROID_SQL),
    (uj.udaf_cluster_sums, kj.CLUSTER_SUMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)
