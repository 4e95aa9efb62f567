"""Parse house numbers and street names from free-text addresses."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    flatten,
    lit,
    map_from_arrays,
    nullif,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    upper,
    when,
)

from curbline.functions.columns import ColumnOrName, as_column, constant_array, let

# Maps each canonical street type abbreviation to its common variants.
_STREET_TYPES = {
    "AV": ("AVE", "AVENUE"),
    "BL": ("BLVD", "BOULEVARD"),
    "CT": ("COURT",),
    "DR": ("DRIVE",),
    "HWY": ("HIGHWAY",),
    "LN": ("LANE",),
    "PKWY": ("PARKWAY",),
    "PL": ("PLACE",),
    "PLZ": ("PLAZA",),
    "RD": ("ROAD",),
    "ST": ("STR", "STREET"),
    "TER": ("TERRACE",),
    "WY": ("WAY",),
}
_DIRECTIONS = {"N": ("NORTH",), "E": ("EAST",), "S": ("SOUTH",), "W": ("WEST",)}

# Accented uppercase letters and the ASCII equivalents that handheld devices print.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"

# A single typo too easily turns a shorter word into another direction, street type or street.
MIN_FUZZY_MATCH_LETTERS = 4

_WILDCARD = "?"
_HOUSE_NUMBER_PATTERN = r"(\d{1,9})[A-Z]?"
_STREET_TYPE_PATTERN = f"(?:{'|'.join(_STREET_TYPES)})"


def normalize_address_tokens(value: ColumnOrName) -> Column:
    """Split an address into uppercase, unaccented tokens, with ``,`` between clauses.

    Street types and directions are replaced with their canonical abbreviations.
    """
    text = regexp_replace(value, r"[;()\r\n]", ",")
    text = translate(upper(text), _ACCENTED, _UNACCENTED)
    # Three or more letters after a number form a token; fewer are an ordinal or house number suffix.
    tokens = regexp_extract_all(text, lit(r"\d++(?=\p{L}{3})|[\p{L}\d]+|,"), 0)
    abbreviations = {
        variant: abbreviation
        for abbreviation, variants in (_STREET_TYPES | _DIRECTIONS).items()
        for variant in variants
    }
    lookup = map_from_arrays(
        lit(list(abbreviations)), lit(list(abbreviations.values()))
    )
    return transform(tokens, lambda token: coalesce(lookup[token], token))


def extract_first_address(tokens: ColumnOrName) -> dict[str, Column]:
    """Extract the first ``house_number`` and its ``street`` from normalized tokens.

    The street is the rest of the clause after the house number.
    """
    text = array_join(tokens, " ")
    pattern = rf"(?:\A| ){_HOUSE_NUMBER_PATTERN} ([^,]*[^, ])"
    number, street = (
        nullif(regexp_extract(text, pattern, group), lit("")) for group in (1, 2)
    )
    return {"house_number": number.cast("int"), "street": street}


def strip_street_type(street: ColumnOrName) -> Column:
    """Strip the street type suffix from a normalized street; return null if it has none."""
    return nullif(
        regexp_extract(street, rf"\A(.+) {_STREET_TYPE_PATTERN}\z", 1), lit("")
    )


def extract_address_candidates(
    tokens: ColumnOrName, name_lengths: Sequence[int]
) -> Column:
    """Pair each ``house_number`` in normalized tokens with each candidate ``name`` after it.

    Candidates are n-grams of the sizes in ``name_lengths``. ``place`` is the house number's token
    index and ``length`` is the n-gram size. ``goes_on`` flags a partial name: one followed by a
    street type within the next two tokens.
    """
    tokens, lengths = as_column(tokens), constant_array(name_lengths, "int")

    def build_candidate(number: Column, index: Column, length: Column) -> Column:
        lookahead = array_join(F.slice(tokens, index + length + 2, 2), " ")
        return struct(
            number.alias("house_number"),
            array_join(F.slice(tokens, index + 2, length), " ").alias("name"),
            index.alias("place"),
            length.alias("length"),
            lookahead.rlike(rf"\A(?:[^, ]+ )?{_STREET_TYPE_PATTERN}(?: |\z)").alias(
                "goes_on"
            ),
        )

    def extract_candidates_at(token: Column, index: Column) -> Column:
        number = regexp_extract(token, rf"\A{_HOUSE_NUMBER_PATTERN}\z", 1).try_cast(
            "int"
        )
        valid_lengths = F.filter(lengths, lambda length: index + length < size(tokens))
        candidates = transform(
            valid_lengths, lambda length: build_candidate(number, index, length)
        )
        return when(number.isNotNull(), candidates)

    return flatten(array_compact(transform(tokens, extract_candidates_at)))


def build_name_patterns(name: ColumnOrName) -> Column:
    """Return a canonical name and its variants with one letter replaced by a wildcard."""
    patterns = _generate_single_edits(
        name, lambda token, pos: [overlay(token, lit(_WILDCARD), pos, 1)]
    )
    return array_append(patterns, as_column(name))


def build_typo_patterns(name: ColumnOrName) -> Column:
    """Build patterns matching :func:`build_name_patterns` for exactly the names one edit away.

    An edit is an insertion, deletion, substitution or transposition of adjacent letters. Tokens
    with a digit or fewer than ``MIN_FUZZY_MATCH_LETTERS`` letters in the canonical name must
    match exactly.
    """

    def build_corrections(token: Column, pos: Column) -> list[Column]:
        wildcard = lit(_WILDCARD)
        return [
            overlay(token, lit(""), pos, 1),
            overlay(token, wildcard, pos, 0),
            concat(token, wildcard),
            overlay(token, wildcard, pos, 1),
            overlay(token, reverse(substring(token, pos, 2)), pos, 2),
        ]

    return _generate_single_edits(name, build_corrections)


def _generate_single_edits(
    name: ColumnOrName, edit_fn: Callable[[Column, Column], list[Column]]
) -> Column:
    """Generate the distinct name variants from applying ``edit_fn`` at one letter of one token."""

    def edit_token(tokens: Column, token: Column, index: Column) -> Column:
        positions = sequence(lit(1), F.length(token))
        variants = flatten(
            transform(positions, lambda pos: array(*edit_fn(token, pos)))
        )
        valid_variants = F.filter(
            variants, lambda x: F.length(x) >= MIN_FUZZY_MATCH_LETTERS
        )
        prefix = F.slice(tokens, 1, index)
        suffix = F.slice(tokens, index + 2, size(tokens))
        names = transform(valid_variants, lambda x: concat_ws(" ", prefix, x, suffix))
        return when(token.rlike(r"\A\p{L}+\z"), names)

    def edit_each_token(tokens: Column) -> Column:
        return array_compact(
            transform(tokens, lambda token, index: edit_token(tokens, token, index))
        )

    return array_distinct(flatten(let(split(name, " "), edit_each_token)))
