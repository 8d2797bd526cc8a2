import numpy as np
import pytest

from tillroll.llm.quantile_sketch import merge, estimate_quantiles, build_sketch
from tillroll.operators.shaping import create_local_dataframe

SCHEMA = "name string, value double"
PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]
GROUPS = {
    "wide": np.random.default_rng(0).lognormal(sigma=5, size=2001).tolist(),
    "mostly zero": [0.0] * 7 + [0.5] * 3,
    None: [3.0],
}
ROWS = [
    *((name, value) for name, values in GROUPS.items() for value in values),
    ("wide", None),
    ("only null", None),
]


@pytest.mark.parametrize("error", [0.002, 0.05])
def test_quantiles_are_within_relative_error(spark, error):
    results = estimate_quantiles(
        build_sketch(
            create_local_dataframe(spark, ROWS, SCHEMA), ["name"], "value", error
        ),
        ["name"],
        PROBABILITIES,
    ).collect()
    assert {name: count for name, count, _ in results} == {
        name: len(values) for name, values in GROUPS.items()
    }
    for name, _, estimates in results:
        exact = np.quantile(GROUPS[name], PROBABILITIES, method="inverted_cdf")
        np.testing.assert_allclose(estimates, exact, rtol=error + 1e-12)


def test_merged_sketches_match_global_sketch_regardless_of_partitioning(spark):
    df = create_local_dataframe(spark, ROWS, SCHEMA)
    merged_df = merge(build_sketch(df.repartition(7), ["name"], "value", 0.01), [])
    assert sorted(merged_df.collect()) == sorted(
        build_sketch(df.coalesce(1), [], "value", 0.01).collect()
    )


def test_sketch_size_depends_on_value_range_not_row_count(spark):
    assert build_sketch(spark.range(1, 10**6), [], "id", 0.01).count() <= 700


def test_handles_empty_table_and_rejects_invalid_relative_error(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert (
        estimate_quantiles(
            build_sketch(empty_df, ["name"], "value", 0.01), ["name"], PROBABILITIES
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        build_sketch(empty_df, ["name"], "value", 0)
