"""Coordinate imputation, clustering and block face matching for free-text citation addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    length,
    lit,
    posexplode,
    size,
    split,
    struct,
    substr,
    when,
)

from curbline.analytics.geography import POINT, positioned, without_known_meter
from curbline.functions import addresses, geo
from curbline.functions.measures import ticket_count
from curbline.functions.text import is_blank, squeezed_upper
from curbline.models.policies import get_current_policies
from curbline.operators.components import connected_components
from curbline.operators.frames import select_without_inlining
from curbline.operators.lookup import LookupTable, lookup
from curbline.operators.ranking import first_per_key, asc_nulls_last_order
from curbline.storage.workspace import materialize

HOUSE_NUMBERS_PER_BLOCK = 100

# Block face match rules in priority order: the match type, the offset in blocks along the street,
# and whether the match is on the opposite side.
_BLOCK_MATCH_RULES = (
    ("same_face", 0, False),
    ("opposite_face", 0, True),
    ("next_block", -1, False),
    ("next_block", 1, False),
)


def impute_missing_coordinates(citations: DataFrame) -> DataFrame:
    """Return tickets missing coordinates, imputed with the most common point at their address."""
    with_ticket_number = citations.filter(col("ticket_number").isNotNull())
    tickets = _with_normalized_address(with_ticket_number, "ticket_number")
    has_coordinates = geo.is_valid_point(*POINT)
    point_counts = (
        tickets.filter(has_coordinates)
        .groupBy("address", *POINT)
        .agg(ticket_count().alias("support"))
    )
    top_points = first_per_key(
        point_counts, ["address"], [desc("support"), *asc_nulls_last_order(*POINT)]
    )
    missing = (
        tickets.filter(~has_coordinates).select("ticket_number", "address").distinct()
    )
    return lookup(missing, LookupTable.measured(top_points, "address")).select(
        "ticket_number",
        "address",
        *(col(name).cast("double") for name in POINT),
        coalesce("support", lit(0)).alias("support"),
    )


def cluster_addresses(citations: DataFrame) -> DataFrame:
    """Cluster addresses into places using connected components of the address-coordinate graph."""
    address_points = _with_normalized_address(citations).filter(
        geo.is_valid_point(*POINT)
    )
    # Node IDs are prefixed with "a" for addresses and "p" for points, so addresses sort first.
    edges = address_points.select(
        concat_ws(" ", lit("p"), *POINT).alias("source"),
        concat(lit("a"), "address").alias("target"),
    )
    nodes = connected_components(edges).select(
        when(col("node").startswith("a"), substr("node", lit(2))).alias("address"),
        "component",
    )
    places = nodes.groupBy("component").agg(
        F.min("address").alias("place_address"),
        count("address").alias("place_addresses"),
        count_if(col("address").isNull()).alias("place_points"),
    )
    address_nodes = nodes.filter(col("address").isNotNull())
    return lookup(address_nodes, LookupTable.measured(places, "component")).drop(
        "component"
    )


def match_blocks(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Match each ``location`` to a metered ``blockface`` and record the ``match`` type.

    A block face is a street, a range of 100 house numbers and a side (odd or even). An address on
    an unmetered face falls back to the opposite face, then to an adjacent block on the same side;
    otherwise the match is ``none``. Fallback join keys are precomputed, so matching is a lookup.
    ``respelt`` is true if the street matched only after typo correction.
    """
    space_counts = (
        get_current_policies(inventory, "blockface").groupBy("blockface").count()
    )
    parsed = _with_address_tokens(space_counts, "blockface").withColumns(
        addresses.extract_first_address("words")
    )
    faces = materialize(parsed.drop("words"))
    candidate_structs = [
        struct(
            _blockface_join_key(block_offset, opposite_side).alias("face"),
            lit(match_type).alias("match"),
            lit(rank).alias("rank"),
        )
        for rank, (match_type, block_offset, opposite_side) in enumerate(
            _BLOCK_MATCH_RULES
        )
    ]
    candidates = faces.select("blockface", "count", inline(array(*candidate_structs)))
    # If a block face has several spellings, prefer the one used by the most spaces.
    order = [asc("rank"), desc("count"), asc("blockface")]
    best_matches = first_per_key(
        candidates.filter(col("face").isNotNull()), ["face"], order
    )
    face_lookup = LookupTable.measured(
        best_matches.select("face", "blockface", "match"), "face"
    )
    materialized = materialize(df)
    known_addresses = _extract_known_addresses(
        materialized.select("location").distinct(), faces.select("street").dropna()
    )
    location_matches = lookup(
        known_addresses.withColumn("face", _blockface_join_key()), face_lookup
    ).drop("face")
    matched = lookup(
        materialized, LookupTable.measured(location_matches, "location")
    ).fillna("none", "match")
    return matched.select(
        *df.columns, "house_number", "street", "respelt", "blockface", "match"
    )


def match_unlocated_tickets(citations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Apply :func:`match_blocks` to tickets with an address but no known meter or coordinates."""
    with_location = citations.filter(
        col("ticket_number").isNotNull() & ~is_blank("location")
    )
    tickets = positioned(with_location, "ticket_number", "location", "meter_id")
    unlocated = without_known_meter(
        tickets.filter(~geo.is_valid_point(*POINT)), inventory
    )
    return match_blocks(
        unlocated.select("ticket_number", "location").distinct(), inventory
    )


def _with_normalized_address(citations: DataFrame, *columns: str) -> DataFrame:
    with_location = positioned(
        citations.filter(~is_blank("location")), *columns, "location"
    )
    return with_location.withColumn("address", squeezed_upper("location")).drop(
        "location"
    )


def _with_address_tokens(df: DataFrame, column: str) -> DataFrame:
    return select_without_inlining(
        df, "*", addresses.normalize_address_tokens(column).alias("words")
    )


def _extract_known_addresses(locations: DataFrame, streets: DataFrame) -> DataFrame:
    """Extract the first house number followed by a known ``street`` anywhere in each ``location``.

    The longest matching token sequence is used. A street also matches without its street type,
    provided the short name is unambiguous and the text does not specify a different type.
    """
    name_variants = posexplode(array("street", addresses.strip_street_type("street")))
    is_full_name = col("shortened") == 0
    unique_street = when(F.min("street") == F.max("street"), F.min("street"))
    street_names = (
        streets.select("street", name_variants.alias("shortened", "name"))
        .groupBy("name")
        .agg(bool_or(is_full_name).alias("is_full"), unique_street.alias("street"))
        .withColumn(
            "street", when(col("is_full"), col("name")).otherwise(col("street"))
        )
    )
    street_lookup = LookupTable.measured(street_names.dropna(subset="name"), "name")
    token_counts, max_name_length = street_lookup.rows.agg(
        collect_set(size(split("name", " "))), F.max(length("name"))
    ).first()

    candidate_fields = inline(
        addresses.extract_address_candidates("words", token_counts)
    )
    within_max_length = length("name") <= (max_name_length or 0) + 1
    candidates = (
        _with_address_tokens(locations, "location")
        .select("location", candidate_fields)
        .filter(within_max_length)
    )
    matches = lookup(
        _correct_street_typos(materialize(candidates), street_lookup),
        street_lookup,
        how="inner",
    )
    valid_matches = matches.filter(
        col("street").isNotNull() & (col("is_full") | ~col("goes_on"))
    )
    best_matches = first_per_key(
        valid_matches, ["location"], [asc("place"), desc("length")]
    )
    return best_matches.select("location", "house_number", "street", "respelt")


def _correct_street_typos(
    candidates: DataFrame, street_lookup: LookupTable
) -> DataFrame:
    """Correct an unknown ``name`` if exactly one known name is a single edit away.

    Both sides are exploded into patterns and equi-joined. Keeping only the min and max name per
    pattern is enough to detect ambiguity and avoids a many-to-many join.
    """
    known_patterns = street_lookup.rows.withColumn(
        "pattern", explode(addresses.build_name_patterns("name"))
    )
    name_bounds = known_patterns.groupBy("pattern").agg(
        F.min("name").alias("meant"), F.max("name").alias("last")
    )
    unknown_names = materialize(
        lookup(candidates.select("name").distinct(), street_lookup, how="anti")
    )
    typo_patterns = unknown_names.withColumn(
        "pattern", explode(addresses.build_typo_patterns("name"))
    )
    corrections = (
        lookup(typo_patterns, LookupTable.measured(name_bounds, "pattern"), how="inner")
        .groupBy("name")
        .agg(F.min("meant").alias("meant"), F.max("last").alias("last"))
        .filter(col("meant") == col("last"))
        .drop("last")
    )
    corrected_columns = {
        "name": coalesce("meant", "name"),
        "respelt": col("meant").isNotNull(),
    }
    return (
        lookup(candidates, LookupTable.measured(corrections, "name"))
        .withColumns(corrected_columns)
        .drop("meant")
    )


def _blockface_join_key(block_offset: int = 0, opposite_side: bool = False) -> Column:
    house_number = col("house_number")
    block = floor(house_number / HOUSE_NUMBERS_PER_BLOCK) + block_offset
    first_number = (
        block * HOUSE_NUMBERS_PER_BLOCK + (house_number + int(opposite_side)) % 2
    )
    return concat(first_number.cast("string"), lit(" "), "street")
