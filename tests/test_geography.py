"""Test the expected properties of zones, hot spots and address matching."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, substring_index, upper

from curbline.analytics import places
from curbline.datasets import CITATIONS, INVENTORY
from curbline.models.policies import get_current_policies
from curbline.models.silver import read_typed
from curbline.storage.lake import table_path
from tests.builders import rows, make_typed_df


def test_match_blocks_recovers_meter_blockface_from_address_alone(spark, data_dir):
    inventory_df = read_typed(spark, data_dir, INVENTORY)
    ground_truth_df = get_current_policies(inventory_df, "blockface").toDF(
        "meter_id", "true_face"
    )
    labeled_df = read_typed(spark, data_dir, CITATIONS).join(
        ground_truth_df, "meter_id"
    )
    holdout_df = labeled_df.filter("location <> '' AND true_face <> ''").select(
        "location", "true_face"
    )

    def normalize_blockface(col_name):
        return upper(substring_index(col_name, ",", 1))

    is_correct = (
        normalize_blockface("blockface")
        .eqNullSafe(normalize_blockface("true_face"))
        .cast("int")
    )
    matched_df = places.match_blocks(holdout_df.distinct(), inventory_df)
    assert matched_df.agg(avg(is_correct)).first()[0] > 0.97


def test_match_blocks_prefers_longest_known_street_anywhere_in_text(spark):
    streets = ["100 N ST ANDREWS PL", "200 N AVENUE 50", "300 W COURT ST", "400 ELM ST"]
    similar_streets = ["400 ELM ST EXTENSION", "500 OAK ST", "500 OAK AV"]
    expected = {
        "110 N ST JAMES PL": None,
        "110 North St. Andrews Place": "100 N ST ANDREWS PL",
        "210 N AVENUE 64": None,
        "210 N AVE 50 REAR": "200 N AVENUE 50",
        "310 W COURT AV": None,
        "410 ELM": "400 ELM ST",
        "410 ELM PARK RD": None,
        "REAR OF 410 ELM ST": "400 ELM ST",
        f"2 cars, {'by the gate; ' * 400}\n410 ELM ST": "400 ELM ST",
        "410 ELM ST EXTENSION": "400 ELM ST EXTENSION",
        "510 OAK": None,
    }
    inventory_df = make_typed_df(
        spark,
        INVENTORY,
        *({"spaceid": x, "blockface": x} for x in streets + similar_streets),
    )
    citations_df = make_typed_df(
        spark, CITATIONS, *({"location": text} for text in expected)
    )
    assert (
        dict(
            rows(
                places.match_blocks(citations_df, inventory_df), "location", "blockface"
            )
        )
        == expected
    )


def test_match_blocks_corrects_single_typo_in_long_word_if_unambiguous(spark):
    streets = [
        "100 N MAPLE ST",
        "200 AVENUE 50",
        "300 ELM ST",
        "400 BAKER RD",
        "400 BAYER RD",
    ]
    similar_streets = ["500 CEDAR ST", "500 CEDAR AV", "500 CEDARS LN"]
    typos = ["MAPPLE", "APLE", "MAPL", "MABLE", "MALPE", "MAPEL", "AMPLE"]
    unknown_streets = [
        "110 S MAPLE ST",
        "110 N MAPLE CT",
        "210 AVENUE 51",
        "310 ELK ST",
    ]
    expected = {
        **{f"110 N {typo} ST": ("100 N MAPLE ST", True) for typo in typos},
        "110 N MAPEL, then 310 ELM ST": ("100 N MAPLE ST", True),
        "410 BAKRE RD": ("400 BAKER RD", True),
        "410BAKER RD": ("400 BAKER RD", False),
        **dict.fromkeys(unknown_streets, (None, None)),
        **dict.fromkeys(["110 N MABEL ST", "410 BAER RD", "510 CEDAR"], (None, None)),
        f"110 {'M' * 50_000}": (None, None),
    }
    inventory_df = make_typed_df(
        spark,
        INVENTORY,
        *({"spaceid": x, "blockface": x} for x in streets + similar_streets),
    )
    citations_df = make_typed_df(
        spark, CITATIONS, *({"location": text} for text in expected)
    )
    actual = rows(
        places.match_blocks(citations_df, inventory_df),
        "location",
        "blockface",
        "respelt",
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_handwritten_citation_matching_meets_precision_and_recall_thresholds(
    spark, data_dir
):
    inventory_df = read_typed(spark, data_dir, INVENTORY)
    ground_truth_df = get_current_policies(inventory_df, "blockface").toDF(
        "meter_id", "true_face"
    )
    handwritten_df = spark.read.parquet(table_path(data_dir, "handwritten_citations"))
    matched_df = places.match_blocks(
        handwritten_df.join(ground_truth_df, "meter_id").filter("true_face <> ''"),
        inventory_df,
    )
    predicted, expected = (
        upper(substring_index(col_name, ",", 1))
        for col_name in ("blockface", "true_face")
    )
    metrics = (
        avg(is_correct.cast("int"))
        for is_correct in (predicted == expected, predicted.eqNullSafe(expected))
    )
    precision, recall = matched_df.agg(*metrics).first()
    assert precision > 0.96 and recall > 0.85


def test_matches_only_unlocated_tickets_to_closest_blockface(spark):
    blockfaces = [
        "200 ELM ST",
        "200 ELM ST",
        "200 Elm St",
        "500 ELM ST",
        "501 ELM ST",
        "",
        None,
    ]
    spaces = (
        {"spaceid": f"S{i}", "blockface": blockface}
        for i, blockface in enumerate(blockfaces)
    )
    locations = [
        "214 elm street, rear",
        "215 ELM ST",
        "601 ELM ST",
        "901 ELM ST",
        "214 ELM AV",
        "?",
    ]
    citations_df = make_typed_df(
        spark,
        CITATIONS,
        *(
            {"ticket_number": str(i), "location": text}
            for i, text in enumerate(locations)
        ),
        {
            "ticket_number": "0",
            "location": locations[0],
            "meter_id": "unknown",
            "loc_lat": "0",
        },
        {"ticket_number": "metered", "location": locations[0], "meter_id": "S0"},
        {
            "ticket_number": "located",
            "location": locations[0],
            "loc_lat": "1",
            "loc_long": "1",
        },
        {"ticket_number": "blank", "location": " "},
    )
    matched_df = places.match_unlocated_tickets(
        citations_df, make_typed_df(spark, INVENTORY, *spaces)
    )
    assert rows(matched_df, "ticket_number", "blockface", "match") == [
        ("0", "200 ELM ST", "same_face"),
        ("1", "200 ELM ST", "opposite_face"),
        ("2", "501 ELM ST", "next_block"),
        *((number, None, "none") for number in "345"),
    ]
