"""Tests that water-filling matches hand-computed values and that data mixes meet their targets."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from curbline.llm import mixing
from curbline.operators.frames import create_small_df
from tests.builders import physical_plan, rows


@pytest.mark.parametrize(
    ("sources", "targets"),
    [
        ([(500, 1.0), (500, 3.0)], [250, 750]),
        ([(10, 5.0), (100, 2.0), (400, 1.0), (490, 1.0)], [30, 300, 335, 335]),
        ([(0, 5.0), (100, 1.0), (900, 0.0)], [0, 300, 0]),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(spark, sources, targets):
    df = create_small_df(spark, sources, "source_size long, weight double")
    assert [row[2] for row in rows(mixing.water_fill(df, 1000, 3))] == pytest.approx(
        targets
    )


def test_assigns_weights_by_name_or_code_point_order_with_nulls_last(spark):
    sources_df = create_small_df(
        spark, [[None], ["é"], ["a"], ["Z"], [""]], "source string"
    )
    weight_fns = mixing.cyclic_weights([5, 2, 1]), mixing.named_weights(
        {None: 4, "a": 3}, default=1
    )
    weighted_df = sources_df.select(
        "source", *(weight_fn(col("source")) for weight_fn in weight_fns)
    )
    assert rows(weighted_df) == [
        ("", 5, 1),
        ("Z", 2, 1),
        ("a", 1, 3),
        ("é", 5, 1),
        (None, 2, 4),
    ]


def test_plan_mix_meets_targets_and_is_deterministic_on_edge_case_rows(spark):
    rng = random.Random(3)
    sources = ["hot"] * 600 + ["", "b", None] * 150 + ["tiny"] * 3
    docs = [(i, "w " * rng.randint(1, 80), source) for i, source in enumerate(sources)]
    docs += [
        (-1, "w " * 20_000, "hot"),
        (-2, None, "b"),
        (-3, "", "void"),
        *[(None, "w", "b")] * 2,
    ]
    df = create_small_df(spark, docs, "doc_id long, text string, source string")
    df = df.withColumns({name: lit("theirs") for name in ("size", "stratum", "row")})
    plan, repartitioned_plan = (
        mixing.plan_mix(
            input_df, mixing.cyclic_weights([5, 2, 1]), docs_per_stratum=100
        )
        for input_df in (df, df.repartition(5))
    )
    plan_rows = plan.collect()
    assert Counter(plan_rows) == Counter(repartitioned_plan.collect()) and len(
        plan_rows
    ) == len(docs)
    assert {(row["stratum"], row["row"]) for row in plan_rows} == {("theirs", "theirs")}
    assert {row.copies for row in plan_rows} == {0, 1, 2, 3}
    assert all(row.size == len((row.text or "").split()) for row in plan_rows)
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    for source, target in targets.items():
        sampled_size = sum(
            row.size * row.copies for row in plan_rows if row.source == source
        )
        assert abs(sampled_size - target) <= (10_000 if source == "hot" else 40)
    assert "Python" not in physical_plan(plan)


def test_repeat_copies_emits_one_row_per_copy(spark):
    plan = create_small_df(spark, [("a", 0), ("b", 2)], "name string, copies int")
    assert rows(mixing.repeat_copies(plan), "name", "copy") == [("b", 0), ("b", 1)]
