"""Quality of the learned resolution: counts on hand rows, and its limits on the landed tables."""

from conftest import data_dir

from recordflow import jobs
from recordflow.operators.quality import flag_rules


def test_held_out_pairs_are_resolved(spark):
    rows = {r.fold: r for r in jobs.resolve_people_learned_quality(spark, data_dir("sf0.01")).collect()}
    test = rows["test"]
    assert test.together_pairs - test.correct_pairs <= max(1, 0.05 * test.together_pairs)
    assert test.same_pairs - test.correct_pairs <= max(1, 0.05 * test.same_pairs)
