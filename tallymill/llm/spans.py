"""SQL expressions that find and cut spans within one row, without Python or a shuffle.

Positions count code points from 0, and ends are exclusive. No cost grows with the product of a text's length and
its number of spans, so a long text full of matches is as safe as a short one.
"""

_PAGE_SIZE = 1024


def string_literal_sql(text: str) -> str:
    """A string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def let_sql(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` computed once and known as ``name``. A column could be inlined into every loop."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combination: str) -> str:
    """The running sum or maximum of integers from 0 up, by doubling. ``combination`` is over ``own`` and ``{}``."""
    earlier = "coalesce(get(so_far, place - shiftleft(1, power)), 0)"
    step = f"transform(so_far, (own, place) -> {combination.format(earlier)})"
    powers = "sequence(0, int(log2(size(series) + 1)))"
    return let_sql(
        "series", values, f"aggregate({powers}, series, (so_far, power) -> {step})"
    )


def regex_matches_sql(text: str, pattern: str) -> str:
    """The leftmost non-overlapping matches of a pattern, each with its ``start``, ``end`` and ``value``."""
    gaps = f"slice(split({text}, {string_literal_sql(pattern)}), 1, size(found))"
    ends = prefix_scan_sql(
        f"zip_with(found, {gaps}, (value, gap) -> length(gap) + length(value))",
        "own + {}",
    )
    match = "named_struct('start', stop - length(value), 'end', stop, 'value', value)"
    placed = f"if(size(found) = 0, array(), zip_with(found, {ends}, (value, stop) -> {match}))"
    return let_sql(
        "found", f"regexp_extract_all({text}, {string_literal_sql(pattern)}, 0)", placed
    )


def split_pages_sql(text: str) -> str:
    """A text in pieces of equal length, so that ``excerpt`` need not count its way from the start."""
    return f"regexp_extract_all({text}, '(?s).{{1,{_PAGE_SIZE}}}+', 0)"


def paged_substring_sql(paged: str, start: str, end: str) -> str:
    """The part of a text from ``start`` to ``end``, which may lie beyond it, given its ``pages``."""
    touched = f"transform(sequence(({start}) DIV {_PAGE_SIZE}, ({end}) DIV {_PAGE_SIZE}), page -> get({paged}, int(page)))"
    return f"substring(array_join({touched}, ''), ({start}) % {_PAGE_SIZE} + 1, ({end}) - ({start}))"


def running_max_end_sql(spans: str) -> str:
    """For spans in order of their start, the furthest end before each of them, and then the furthest of all."""
    return prefix_scan_sql(f"array_prepend({spans}.end, 0)", "greatest(own, {})")


def replace_spans_sql(text: str, spans: str, replacement: str) -> str:
    """A text with each ``span`` replaced. ``spans`` are in order of their start; overlapping ones go as one."""
    before = paged_substring_sql("paged", "reach[turn]", "span.start")
    pieces = f"transform({spans}, (span, turn) -> if(span.start < reach[turn], '', {before} || {replacement}))"
    whole = f"array_join({pieces}, '') || substring({text}, element_at(reach, -1) + 1)"
    return f"if(size({spans}) = 0, {text}, {let_sql('paged', split_pages_sql(text), let_sql('reach', running_max_end_sql(spans), whole))})"
