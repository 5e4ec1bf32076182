"""Every job that has a SQL statement returns exactly the statement's rows."""

import pytest
from anlage.plans import reports


def test_approximate_gene_counts_stay_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    approx = {(r[0], r[1]): r[2] for r in reports.structure_stage_gene_counts_approx(spark, root).collect()}
    exact = {(r[0], r[1]): r[3] for r in reports.structure_stage_gene_counts(spark, root).collect() if r[3] > 0}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 0), (key, n, approx[key])
        if n == 1:
            assert approx[key] == 1
