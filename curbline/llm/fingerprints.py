"""Weighted MinHash fingerprints using improved consistent weighted sampling (Ioffe, 2010).

Each text is a bag of lower-cased words weighted by term frequency. For each term and sample,
``r`` and ``c`` are drawn from Gamma(2, 1) and ``beta`` from U(0, 1), seeded only by the term and
sample. With ``t = floor(ln(weight) / r + beta)``, the term's weighted hash is
``c / exp(r * (t - beta + 1))``, and each sample keeps the minimum. Two texts have the same minimum
with probability equal to their generalised Jaccard similarity: the sum of per-term minimum weights
divided by the sum of per-term maximum weights. No Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    col,
    explode,
    floor,
    get,
    length,
    lit,
    log,
    lower,
    lpad,
    nvl,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from curbline.functions.columns import ColumnOrName
from curbline.llm.words import words

SAMPLES = 64

_DIGITS = 8
# The minimum hash times the text's total weight is Exp(1), so it exceeds this cutoff with
# probability 2e-9. Candidates whose lower bound exceeds it are pruned before computing logarithms.
_BID_CUTOFF = 20.0


def fingerprint(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), num_samples: int = SAMPLES
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each ``text``, with eight hex digits per sample.

    Texts with the same bag of words get the same fingerprint; null texts and texts without words
    get all zeros. Rows with equal keys (null-safe) are treated as one document using each word's
    maximum count, so duplicate rows have no effect. Text length is unlimited, empty input returns
    no rows, and other columns are ignored. No shuffle is needed if the input is already
    partitioned by a subset of the keys.
    """
    aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(
        *(col(key).alias(alias) for key, alias in zip(keys, aliases)), "text"
    )
    weighted_hashes = _draw_weighted_hashes(_compute_term_weights(texts), num_samples)
    min_hashes = weighted_hashes.groupBy(*aliases, "sample").agg(
        F.min("log_bid").alias("log_bid")
    )

    # The weighted hash is determined by the term and its step t, so it identifies that pair.
    code = when(col("log_bid").isNotNull(), shiftrightunsigned(xxhash64("log_bid"), 32))
    codes = min_hashes.select(*aliases, "sample", code.alias("code"))
    code_cols = (
        F.max(when(col("sample") == i, col("code"))) for i in range(num_samples)
    )
    signatures = codes.groupBy(*aliases).agg(array(*code_cols).alias("codes"))
    hex_codes = transform("codes", lambda x: lpad(F.hex(nvl(x, lit(0))), _DIGITS, "0"))
    return signatures.select(
        *(col(alias).alias(key) for key, alias in zip(keys, aliases)),
        lower(array_join(hex_codes, "")).alias("fingerprint"),
    )


def estimate_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate similarity as the fraction of samples on which two fingerprints match."""
    starts = sequence(lit(1), length(left), lit(_DIGITS))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, _DIGITS) == substring(right, pos, _DIGITS),
    )
    return array_size(matches) / array_size(starts)


def _compute_term_weights(texts: DataFrame) -> DataFrame:
    """Return one row per distinct word in each text, using an array sort instead of a groupBy.

    A text without words produces a single row with a null ``term``.
    """
    hashes, ends = col("hashes"), col("ends")
    word_hashes = transform(words(lower("text")), lambda word: xxhash64(word))
    run_ends = transform(
        hashes, lambda x, i: when(~x.eqNullSafe(get(hashes, i + 1)), i + 1)
    )
    weight = col("end") - nvl(get(ends, col("run") - 1), lit(0))
    return (
        texts.withColumn("hashes", sort_array(word_hashes))
        .withColumn("ends", array_compact(run_ends))
        .select("*", posexplode_outer(ends).alias("run", "end"))
        .withColumns(
            {
                "term": get(hashes, col("end") - 1),
                "log_weight": log(weight),
                "hopeless": nvl(
                    _BID_CUTOFF * try_divide(weight, size(hashes)), lit(1.0)
                ),
            }
        )
    )


def _draw_weighted_hashes(terms: DataFrame, num_samples: int) -> DataFrame:
    """Compute the log weighted hash (``log_bid``) for each term and ``sample`` within the cutoff.

    The sum of two exponential draws is Gamma(2, 1), and the first draw's fraction of the sum is
    uniform and independent of it. So ``c = e1 + e2`` yields another exponential draw
    ``e3 = ln(c / e1)``, which gives ``r = e3 + e4`` and ``beta = e4 / r``. With this construction,
    the hash is ``e1`` at weight 1 and at least ``e1 / exp(e4) / weight`` otherwise, and both can
    be bounded without computing a logarithm.
    """
    bits = xxhash64("term", "sample")
    u1 = _bits_to_uniform(shiftrightunsigned(bits, 32))
    u4 = _bits_to_uniform(bits)
    lower_bound = when(col("log_weight") > 0, u1 * u4).otherwise(u1)
    e1, e4, log_c, r, beta = map(col, ("e1", "e4", "log_c", "r", "beta"))
    step = floor(col("log_weight") / r + beta)
    return (
        terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
        .filter(lower_bound <= col("hopeless"))
        .withColumns({"e1": -log(1 - u1), "e4": -log(u4)})
        .withColumn("log_c", log(e1 - log(_bits_to_uniform(xxhash64(bits)))))
        .withColumn("r", log_c - log(e1) + e4)
        .withColumn("beta", e4 / r)
        .withColumn("log_bid", log_c - r * (step - beta + 1))
    )


def _bits_to_uniform(bits: Column) -> Column:
    """Map the low 32 bits to a value in the open interval (0, 1)."""
    return (bits.bitwiseAND(2**32 - 1) + 0.5) * 2.0**-32
