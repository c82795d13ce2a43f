"""Subtractable document fingerprints: invertible Bloom lookup tables (IBLTs) of paragraphs.

Based on Eppstein et al., "What's the Difference?" (2011). Each paragraph's digest is inserted into
three cells of a small table. Subtracting the tables of two versions cancels all common paragraphs,
regardless of their number. A digest can be recovered from a pure cell (one with a single digest),
and removing it from its other cells can make those pure in turn. If this peeling process stalls,
decoding is retried with wider tables.

All operations are row-level Spark expressions, with no Python UDFs or shuffles. Tables are stored
as sparse arrays of non-empty cells, so processing cost does not grow with table width.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stridebook.llm.expressions import let

# Number of cells in each of a fingerprint's three subtables. Differences of up to about twice
# this many paragraphs can be decoded.
IBLT_WIDTH = 16

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 12
_PEELING_ROUNDS = 12


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full ``text``.

    A paragraph is a non-blank line with surrounding whitespace trimmed. Duplicates and order are
    ignored. Null and empty texts get an empty fingerprint; equal texts get equal fingerprints.
    """
    return docs.withColumn("fingerprint", sketch(paragraph_digests(col("text"))))


def compare_versions(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add or replace the ``difference`` column by running ``reconcile`` on two text columns."""
    signatures = (signature(col(name)) for name in (old_col, new_col))
    return versions.withColumn("difference", reconcile(*signatures))


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = split(coalesce(text, lit("")), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(" \t\r")))
    digests = transform(
        array_remove(trimmed, ""), lambda paragraph: xxhash64(paragraph)
    )
    return array_distinct(digests)


def sketch(digests: Column, width: Column | int = IBLT_WIDTH) -> Column:
    """Build an IBLT. Each ``cell`` holds a ``count`` and the XOR sums ``digest`` and ``check``."""
    return _sum_by_cell(_cell_entries(digests, 1, width))


def signature(text: Column) -> Column:
    """Return a text's ``fingerprint`` along with the ``digests`` needed to build wider tables."""
    return let(
        paragraph_digests(text),
        lambda digests: _named_struct(fingerprint=sketch(digests), digests=digests),
    )


def serialize_iblt(table: Column) -> Column:
    """Serialize an IBLT as hexadecimal, e.g. ``iblt:0.1.9F3C.77A1;...``."""
    cells = transform(
        table,
        lambda c: concat_ws(
            ".", *(F.hex(c[n]) for n in ("cell", "count", "digest", "check"))
        ),
    )
    return concat(lit("iblt:"), array_join(cells, ";"))


def subtract_iblt(old: Column, new: Column) -> Column:
    """Subtract ``new`` from ``old`` cell by cell. Both tables must have the same width."""
    negated = transform(new, lambda cell: cell.withField("count", -cell["count"]))
    return _sum_by_cell(concat(old, negated))


def decode_iblt(difference: Column, width: Column | int = IBLT_WIDTH) -> Column:
    """Recover the ``removed`` and ``added`` digests; ``decoded`` is true if all were recovered."""

    def peel_round(state: Column) -> Column:
        def remove_pure_digests(pure: Column) -> Column:
            negated = [
                _cell_entries(pure.removed, -1, width),
                _cell_entries(pure.added, 1, width),
            ]
            return _named_struct(
                cells=_sum_by_cell(concat(state.cells, *negated)),
                removed=concat(state.removed, pure.removed),
                added=concat(state.added, pure.added),
                moving=size(pure.removed) + size(pure.added) > 0,
            )

        pure = _named_struct(
            removed=_pure_cell_digests(state.cells, 1),
            added=_pure_cell_digests(state.cells, -1),
        )
        should_continue = state.moving & (size(state.cells) > 0)
        return when(should_continue, let(pure, remove_pure_digests)).otherwise(state)

    return aggregate(
        sequence(lit(1), lit(_PEELING_ROUNDS)),
        _named_struct(
            cells=difference,
            removed=_empty_digests(),
            added=_empty_digests(),
            moving=lit(True),
        ),
        lambda state, _: peel_round(state),
        lambda state: _named_struct(
            removed=sort_array(state.removed),
            added=sort_array(state.added),
            decoded=size(state.cells) == 0,
        ),
    )


def reconcile(old: Column, new: Column) -> Column:
    """Diff two ``signature`` structs by fingerprint, retrying with wider tables if decoding fails.

    Returns the ``decode_iblt`` fields, the ``width`` used, and ``likeness``: the Jaccard similarity
    of the two paragraph sets, or 1 if both are empty.
    """

    def compare(pair: Column) -> Column:
        def try_decode(previous: Column, width: Column) -> Column:
            tables = (
                when(width == IBLT_WIDTH, side.fingerprint).otherwise(
                    sketch(side.digests, width)
                )
                for side in (pair.old, pair.new)
            )
            result = let(
                decode_iblt(subtract_iblt(*tables), width),
                lambda r: r.withField("width", width),
            )
            return when(previous.decoded, previous).otherwise(result)

        def add_similarity(result: Column) -> Column:
            n_entries = aggregate(
                pair.old.fingerprint, lit(0), lambda acc, c: acc + c["count"]
            )
            n_common = n_entries / _NUM_SUBTABLES - size(result.removed)
            n_union = n_entries / _NUM_SUBTABLES + size(result.added)
            return result.withField(
                "likeness", coalesce(try_divide(n_common, n_union), lit(1.0))
            )

        widths = lit(
            [IBLT_WIDTH * _GROWTH_FACTOR**attempt for attempt in range(_MAX_ATTEMPTS)]
        )
        initial_state = _named_struct(
            removed=_empty_digests(),
            added=_empty_digests(),
            decoded=lit(False),
            width=lit(0),
        )
        return aggregate(widths, initial_state, try_decode, add_similarity)

    return let(_named_struct(old=old, new=new), compare)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _empty_digests() -> Column:
    return array().cast("array<bigint>")


def _cell_entries(digests: Column, count: int, width: Column | int) -> Column:
    """Build one cell entry per digest and subtable."""

    def make_entry(digest: Column, subtable: int) -> Column:
        return _named_struct(
            cell=pmod(xxhash64(digest, lit(subtable)), lit(width)) * _NUM_SUBTABLES
            + subtable,
            count=lit(count),
            digest=digest,
            check=xxhash64(digest),
        )

    return flatten(
        transform(
            digests, lambda d: array(*(make_entry(d, i) for i in range(_NUM_SUBTABLES)))
        )
    )


def _pure_cell_digests(cells: Column, count: int) -> Column:
    pure = F.filter(
        cells, lambda c: (c["count"] == count) & (c.check == xxhash64(c.digest))
    )
    return array_distinct(pure.digest)


def _sum_by_cell(entries: Column) -> Column:
    """Sum entries per cell with a sort-based aggregation, dropping cells that cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        return _named_struct(
            cell=acc.cell,
            count=acc["count"] + entry["count"],
            digest=acc.digest.bitwiseXOR(entry.digest),
            check=acc.check.bitwiseXOR(entry.check),
        )

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~get(sorted_entries, i).cell.eqNullSafe(
                get(sorted_entries, i - 1).cell
            )

        def sum_groups(offsets: Column) -> Column:
            def sum_group(stop: Column, i: Column) -> Column:
                rest = F.slice(sorted_entries, offsets[i] + 1, stop - offsets[i] - 1)
                return aggregate(rest, sorted_entries[stop - 1], add_entry)

            return transform(F.slice(offsets, 2, size(offsets)), sum_group)

        return let(
            F.filter(sequence(lit(0), size(sorted_entries)), is_boundary), sum_groups
        )

    cells = let(sort_array(entries), aggregate_sorted)
    return F.filter(
        cells, lambda c: (c["count"] != 0) | (c.digest != 0) | (c.check != 0)
    )
