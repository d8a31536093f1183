"""Column expressions for the edit similarity of normalized lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopperlens.llm.frames import let

# Up to this length, the exact distance is cheaper to compute than its bounds.
_SHORT_LINE = 128
# Length of the anchor substrings used to align two lines.
_PIN = 16
# Compute the per-gap upper bound only if it is this many times cheaper than the exact distance. Larger gaps rarely pass.
_GAP_SAVING = 12
# Approximate characters of unrelated text needed to prove one edit. These constants affect speed only, never results.
_CHARACTERS_PER_EDIT = 1.8


def is_edit_similar(line: Column, other: Column, percent: int) -> Column:
    """Return whether two normalized lines have an edit similarity of at least `percent`.

    The exact distance takes quadratic time, so most pairs are resolved with upper and lower bounds.
    """
    return (
        F.when(~passes_length_filter(F.length(line), F.length(other), percent), False)
        .when(F.length(line) <= _SHORT_LINE, within_distance(line, other, percent))
        .otherwise(
            F.coalesce(
                _check_distance_bounds(line, other, percent),
                within_distance(line, other, percent),
            )
        )
    )


def within_distance(line: Column, other: Column, percent: int) -> Column:
    """Evaluate `is_edit_similar` using only the Levenshtein distance. Best suited to short lines."""
    return (
        F.call_function(
            "levenshtein",
            line,
            other,
            _allowed_edits(F.length(line), F.length(other), percent),
        )
        >= 0
    )


def passes_length_filter(length: Column, other: Column, percent: int) -> Column:
    """Return whether lines of these two lengths can reach an edit similarity of `percent`."""
    return F.abs(length - other) <= _allowed_edits(length, other, percent)


def _allowed_edits(length: Column, other_length: Column, percent: int) -> Column:
    return F.floor(
        F.greatest(length, other_length).cast("long") * (100 - percent) / 100
    ).cast("int")


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _check_distance_bounds(line: Column, other: Column, percent: int) -> Column:
    """Evaluate `is_edit_similar` from distance bounds on the unmatched spans. Return null if inconclusive."""
    is_length_ordered = F.length(line) <= F.length(other)
    line_pair = _record(
        short=F.when(is_length_ordered, line).otherwise(other),
        long=F.when(is_length_ordered, other).otherwise(line),
        size=F.least(F.length(line), F.length(other)),
        surplus=F.abs(F.length(line) - F.length(other)),
        allowed=_allowed_edits(F.length(line), F.length(other), percent),
    )

    def evaluate_bounds(pair: Column, gaps: Column) -> Column:
        cost = F.aggregate(
            gaps,
            F.lit(0.0),
            lambda acc, gap: acc + gap.size.cast("double") * gap.long_size,
        )
        is_match = (_GAP_SAVING * cost <= F.pow(pair.size, 2)) & (
            _distance_upper_bound(pair, gaps) <= pair.allowed
        )
        is_mismatch = (_end_gap_lower_bound(pair, gaps) > pair.allowed) | (
            _distance_lower_bound(pair, gaps) > pair.allowed
        )
        return F.when(is_match, True).when(is_mismatch, False)

    return let(
        line_pair,
        lambda pair: let(
            _unmatched_spans(pair), lambda gaps: evaluate_bounds(pair, gaps)
        ),
    )


def _max_alignment_shift(pair: Column) -> Column:
    """Return how far the allowed edits can shift a character left, or right beyond the length difference."""
    return F.shiftright(pair.allowed - pair.surplus, 1)


def _unmatched_spans(pair: Column) -> Column:
    """Return the gaps (size, start, long_size, long_start) between anchors found in the same order in both lines."""

    def append_gap(acc: Column, end: Column, long_end: Column) -> Column:
        size = end - acc.start
        long_size = long_end - acc.long_start
        gap = _record(
            size=size, start=acc.start, long_size=long_size, long_start=acc.long_start
        )
        return F.when(size + long_size > 0, F.concat(acc.gaps, F.array(gap))).otherwise(
            acc.gaps
        )

    def match_anchor(acc: Column, anchor: Column) -> Column:
        def advance_if_aligned(pos: Column) -> Column:
            # A match far ahead is likely spurious, unless it follows an unmatched span of similar length.
            is_nearby = (pos > 0) & (
                pos - acc.long_start <= 2 * (anchor.start - acc.start + _PIN)
            )
            next_acc = _record(
                start=anchor.start + _PIN,
                long_start=pos + _PIN,
                gaps=append_gap(acc, anchor.start, pos),
            )
            is_reachable = (pos - anchor.start).between(
                -_max_alignment_shift(pair), pair.surplus + _max_alignment_shift(pair)
            )
            return F.when(is_nearby & is_reachable, next_acc).otherwise(acc)

        return let(
            F.position(anchor.text, pair.long, acc.long_start), advance_if_aligned
        )

    chunks = F.regexp_extract_all(pair.short, F.lit(f"(?s).{{{_PIN}}}"), 0)
    anchors = F.transform(
        chunks, lambda text, i: _record(text=text, start=i * _PIN + 1)
    )
    empty_gaps = F.array().cast(
        "array<struct<size: int, start: int, long_size: int, long_start: int>>"
    )
    return F.aggregate(
        F.filter(anchors, lambda anchor: pair.long.contains(anchor.text)),
        _record(start=F.lit(1), long_start=F.lit(1), gaps=empty_gaps),
        match_anchor,
        lambda acc: append_gap(acc, pair.size + 1, pair.size + pair.surplus + 1),
    )


def _distance_upper_bound(pair: Column, gaps: Column) -> Column:
    """Return an upper bound on the edit distance by summing the distances of the individual gaps."""

    def gap_distance(gap: Column) -> Column:
        return F.levenshtein(
            pair.short.substr(gap.start, gap.size),
            pair.long.substr(gap.long_start, gap.long_size),
        )

    return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap_distance(gap))


def _end_gap_lower_bound(pair: Column, gaps: Column) -> Column:
    """Return a lower bound on the edit distance from the first or last gap, or 0 if both look too small to be useful.

    Removing the same number of characters from the same end of both lines never increases their distance, and removing
    a common prefix or suffix leaves it unchanged. The lines are therefore trimmed to their first or last difference.
    """
    first = F.get(gaps, 0)
    last = F.try_element_at(gaps, F.lit(-1))
    size = _required_sample_length(pair, pair.surplus)
    start = F.when(first.size >= last.size, first.start).otherwise(
        F.greatest(last.start + last.size - size, F.lit(1))
    )
    distance = let(
        start,
        lambda pos: F.levenshtein(
            pair.short.substr(pos, size), pair.long.substr(pos, size + pair.surplus)
        ),
    )
    return F.when(
        4 * F.greatest(first.size, last.size) >= 3 * size, distance
    ).otherwise(0)


def _required_sample_length(pair: Column, lower_bound: Column) -> Column:
    return (_CHARACTERS_PER_EDIT * (pair.allowed - lower_bound)).cast("int") + 2 * _PIN


def _distance_lower_bound(pair: Column, gaps: Column) -> Column:
    """Return a bound that exceeds the allowed edits only if the edit distance does.

    Within the allowed edits, a span of the shorter line can only align inside a window of the longer line. Its distance
    to that window, minus their length difference, counts edits needed on top of the lines' own length difference. This
    holds for any non-overlapping spans, so the choice of spans only affects how quickly the threshold is reached.
    """
    max_shift = _max_alignment_shift(pair)

    def add_gap_bound(acc: Column, gap: Column) -> Column:
        size = F.least(gap.size, _required_sample_length(pair, acc))
        # Align a trailing span to the end of the line, which narrows the window just as the start of the line does.
        start = F.when(
            gap.start + gap.size > pair.size, pair.size + 1 - size
        ).otherwise(gap.start)
        lo = F.greatest(start - max_shift, F.lit(1))
        hi = F.least(start + size + max_shift, pair.size + 1) + pair.surplus
        distance = F.levenshtein(
            pair.short.substr(start, size), pair.long.substr(lo, hi - lo)
        )
        return F.when(acc > pair.allowed, acc).otherwise(
            acc + distance - (hi - lo - size)
        )

    # Skip small gaps: their characters all match somewhere in the window, adding nothing to the bound.
    large_gaps = F.sort_array(
        F.filter(gaps, lambda gap: 4 * gap.size > pair.allowed), asc=False
    )
    total_gap_size = F.aggregate(large_gaps, F.lit(0), lambda acc, gap: acc + gap.size)
    may_exceed_threshold = total_gap_size > _CHARACTERS_PER_EDIT * (
        pair.allowed - pair.surplus
    )
    return F.when(
        may_exceed_threshold, F.aggregate(large_gaps, pair.surplus, add_gap_bound)
    ).otherwise(pair.surplus)
