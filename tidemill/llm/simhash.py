"""SQL expressions for SimHash fingerprints of word windows (Charikar, 2002) and their lookup keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    octet_length,
    posexplode,
    size,
    when,
    xxhash64,
    zip_with,
)

from tidemill.functions.binding import evaluate_once

MAX_WIDTH = 63
SHORT_WORD_BYTES = 4

_NIBBLE_LOW_BIT_MASK = 0x1111111111111111
_BYTE_LOW_BIT_MASK = 0x0101010101010101
_MAX_NIBBLE_COUNT = 15


def features(words: Column, lookahead: int) -> Column:
    """Return a feature hash for each word except the last ``lookahead`` words (0 or 1).

    A few short words make up much of any text, and would give unrelated windows similar fingerprints.
    To avoid this, a short word is hashed together with the word ``lookahead`` positions after it.
    """
    num_features = greatest(size(words) - lookahead, lit(0))
    return zip_with(
        F.slice(words, 1, num_features),
        F.slice(words, 1 + lookahead, num_features),
        lambda word, context_word: xxhash64(
            word, when(octet_length(word) <= SHORT_WORD_BYTES, context_word)
        ),
    )


def fingerprint_windows(df: DataFrame, widths: Sequence[int], stride: int) -> DataFrame:
    """Explode the ``hashes`` array into one row per sliding window, with ``start``, ``width`` and ``fingerprint``.

    A window of each width starts every ``stride`` positions. Its fingerprint is the bitwise majority of
    its hashes. All 64 bit positions are counted in parallel, with eight counters packed into each long,
    and each width builds on the counts of the previous width.
    """
    passthrough_cols = [name for name in df.columns if name != "hashes"]
    last_start_sql = f"greatest(size(hashes) - {min(widths)}, 0)"
    df = df.selectExpr(
        "*", f"explode(sequence(0, {last_start_sql}, {stride})) AS start"
    )
    for prev_width, width in pairwise([0, *sorted(widths)]):
        count_deltas = {
            f"count_{bit}": F.expr(_byte_counts_sql(range(prev_width, width), bit))
            for bit in range(8)
        }
        df = df.withColumns(
            {
                name: delta + col(name) if prev_width else delta
                for name, delta in count_deltas.items()
            }
        )
        # This also splits codegen into one method per width. The JVM would not compile a single method for all widths.
        df = df.withColumn(
            f"of_{width}", evaluate_once(F.expr(_majority_bits_sql(width)))
        )
    exploded_fingerprints = posexplode(
        array(*[f"of_{width}" for width in widths])
    ).alias("rung", "fingerprint")
    df = df.select("*", exploded_fingerprints).withColumn(
        "width", lit(list(widths))[col("rung")]
    )
    return df.filter("start + width <= size(hashes)").select(
        *passthrough_cols, "start", "width", "fingerprint"
    )


def build_probe_keys(radius: int) -> Column:
    """Return one lookup key for each block of a window's ``fingerprint``."""
    return array(
        *[
            _build_block_key(block_index, bit_range)
            for block_index, bit_range in enumerate(_blocks(radius))
        ]
    )


def build_index_keys(radius: int) -> Column:
    """Return the keys from :func:`build_probe_keys`, plus every variant with one bit of the block flipped.

    This is multi-index hashing (Norouzi, Punjani and Fleet, 2012). There are more than ``radius / 2`` blocks,
    so two fingerprints within that Hamming radius differ by at most one bit in some block,
    and a probe key of one is always among the index keys of the other.
    """
    keys = []
    for block_index, bit_range in enumerate(_blocks(radius)):
        key = _build_block_key(block_index, bit_range)
        keys += [key, *(key.bitwiseXOR(1 << bit) for bit in range(len(bit_range)))]
    return array(*keys)


def _blocks(radius: int) -> list[range]:
    num_blocks = max(radius // 2 + 1, 2)
    return [
        range(64 * block_index // num_blocks, 64 * (block_index + 1) // num_blocks)
        for block_index in range(num_blocks)
    ]


def _build_block_key(block_index: int, bit_range: range) -> Column:
    block_sql = (
        f"shiftright(fingerprint, {bit_range.start}) & {(1 << len(bit_range)) - 1}L"
    )
    return F.expr(f"shiftleft(bigint(width) * 64 + {block_index}, 32) | ({block_sql})")


def _majority_bits_sql(width: int) -> str:
    """Build SQL for the bitwise majority. A biased byte counter reaches 64 exactly when its count exceeds ``width / 2``."""
    bias = (MAX_WIDTH - width // 2) * _BYTE_LOW_BIT_MASK
    return " | ".join(
        f"shiftleft(shiftright(count_{bit} + {bias}, 6) & {_BYTE_LOW_BIT_MASK}L, {bit})"
        for bit in range(8)
    )


def _byte_counts_sql(offsets: range, bit: int) -> str:
    """Build SQL that counts, per byte, the hashes with ``bit`` set. Bits four apart share one nibble-packed sum."""
    chunks = [
        offsets[start : start + _MAX_NIBBLE_COUNT]
        for start in range(0, len(offsets), _MAX_NIBBLE_COUNT)
    ]
    nibble_counts = [
        _shift_right_sql(_nibble_counts_sql(chunk, bit % 4), bit // 4 * 4)
        for chunk in chunks
    ]
    return " + ".join(
        f"({counts} & {_MAX_NIBBLE_COUNT * _BYTE_LOW_BIT_MASK}L)"
        for counts in nibble_counts
    )


def _nibble_counts_sql(offsets: range, bit: int) -> str:
    hash_exprs = [f"coalesce(get(hashes, start + {offset}), 0L)" for offset in offsets]
    first_term, *other_terms = [
        f"({_shift_right_sql(expr, bit)} & {_NIBBLE_LOW_BIT_MASK}L)"
        for expr in hash_exprs
    ]
    # Flip the sign bit before the additions and restore it afterwards so that the sum cannot overflow.
    return f"(({' + '.join([f'({first_term} ^ shiftleft(1L, 63))', *other_terms])}) ^ shiftleft(1L, 63))"


def _shift_right_sql(expr: str, num_bits: int) -> str:
    return f"shiftright({expr}, {num_bits})" if num_bits else expr
