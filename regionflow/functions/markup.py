"""Render and update the data block and freshness badges of a dashboard page."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from regionflow.functions.basics import ColumnOrName, as_column
from regionflow.functions.clock import leading_date

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True)
class PageLayout:
    """Literal strings used to locate a page's data block and badges."""

    # The markers, anchors (in priority order) and badge strings used by deployed pages.
    start_marker: str = (
        "// ── AUTO-INJECTED BY inject_data.py — DO NOT EDIT MANUALLY ──"
    )
    end_marker: str = "// ── END INJECTED DATA ──"
    anchors: tuple[str, str] = ("const STATE_COORDS_PROJ", "</script>")
    initial_badge: str = "Board + Survey 2021"
    badge_prefix: str = "Live · Updated "


DEFAULT_LAYOUT = PageLayout()


def render_data_block(
    summary: ColumnOrName,
    flows: ColumnOrName,
    hotspots: ColumnOrName,
    timestamp: ColumnOrName,
    layout: PageLayout = DEFAULT_LAYOUT,
) -> Column:
    """Render the script block containing the three JSON payloads and the refresh timestamp."""
    timestamp = as_column(timestamp)
    # One (prefix, value, suffix) tuple per line between the markers. The pages' scripts depend on
    # these constant names.
    lines = (
        ("// Last refreshed: ", timestamp, ""),
        ("const LIVE_SUMMARY = ", _escape_payload(summary, layout), ";"),
        ("const LIVE_MIGRATION_FLOWS = ", _escape_payload(flows, layout), ";"),
        ("const LIVE_JOB_HOTSPOTS = ", _escape_payload(hotspots, layout), ";"),
        ('const LAST_UPDATED = "', timestamp, '";'),
    )
    parts = [F.lit(f"{layout.start_marker}\n")]
    for prefix, value, suffix in lines:
        parts += [F.lit(prefix), value, F.lit(f"{suffix}\n")]
    return F.concat(*parts, F.lit(layout.end_marker))


def replace_marked_block(
    html: ColumnOrName, block: ColumnOrName, start: str, end: str
) -> Column:
    """Replace every span from ``start`` to the next ``end`` with the literal text of ``block``."""
    # No span can close after the last end marker. Excluding that tail from the search keeps
    # matching linear on pages with many unclosed markers.
    tail = F.substring_index(html, end, -1)
    head = F.left(html, F.length(html) - F.length(tail))
    return F.concat(
        _replace_all(head, f"(?s){_regex_escape(start)}.*?{_regex_escape(end)}", block),
        tail,
    )


def insert_before_anchor(
    html: ColumnOrName, block: ColumnOrName, anchors: Sequence[str]
) -> Column:
    """Insert ``block`` before the first occurrence of the highest-priority anchor in the page."""
    html = as_column(html)
    positions = [F.nullif(F.instr(html, anchor), F.lit(0)) for anchor in anchors]
    padded = F.concat(F.lit("\n"), as_column(block), F.lit("\n\n"))
    return F.coalesce(F.overlay(html, padded, F.coalesce(*positions), 0), html)


def upsert_block(
    html: ColumnOrName, block: ColumnOrName, layout: PageLayout = DEFAULT_LAYOUT
) -> Column:
    """Replace the marked blocks if the page has a start marker; otherwise insert a new block."""
    html = as_column(html)
    replaced = replace_marked_block(html, block, layout.start_marker, layout.end_marker)
    inserted = insert_before_anchor(html, block, layout.anchors)
    return F.when(html.contains(layout.start_marker), replaced).otherwise(inserted)


def upsert_action(html: ColumnOrName, layout: PageLayout = DEFAULT_LAYOUT) -> Column:
    """Return the action that :func:`upsert_block` takes for a page.

    ``replaced``, ``anchor`` and ``script`` indicate where the block is written. ``skipped`` (null
    page), ``unclosed`` (start marker without an end marker) and ``none`` leave the page unchanged.
    """
    html = as_column(html)
    primary_anchor, fallback_anchor = layout.anchors
    content_start = F.instr(html, layout.start_marker) + len(layout.start_marker)
    has_end_marker = F.substr(html, content_start).contains(layout.end_marker)
    marker_action = F.when(has_end_marker, "replaced").otherwise("unclosed")
    return (
        F.when(html.isNull(), "skipped")
        .when(html.contains(layout.start_marker), marker_action)
        .when(html.contains(primary_anchor), "anchor")
        .when(html.contains(fallback_anchor), "script")
        .otherwise("none")
    )


def refresh_badge(
    html: ColumnOrName, date: ColumnOrName, layout: PageLayout = DEFAULT_LAYOUT
) -> Column:
    """Update every initial or dated badge to show ``date``, a string like ``01 May 2026``."""
    badge = F.concat(F.lit(layout.badge_prefix), date)
    dated_pattern, initial_pattern = _badge_patterns(layout)
    return _replace_all(
        _replace_all(html, dated_pattern, badge), initial_pattern, badge
    )


def count_badges(html: ColumnOrName, layout: PageLayout = DEFAULT_LAYOUT) -> Column:
    """Count the badges that :func:`refresh_badge` would update."""
    dated, initial = (
        F.regexp_count(html, F.lit(pattern)) for pattern in _badge_patterns(layout)
    )
    return F.zeroifnull(dated + initial)


def latest_badge_date(
    html: ColumnOrName, layout: PageLayout = DEFAULT_LAYOUT
) -> Column:
    """Return the latest valid badge date in the page, or null if there is none."""
    pattern = (
        _regex_escape(layout.badge_prefix)
        + f"([0-9]{{2}} (?:{'|'.join(_MONTHS)}) [0-9]{{4}})"
    )

    def parse_date(date_str: Column) -> Column:
        month = F.array_position(F.lit(list(_MONTHS)), date_str.substr(4, 3))
        iso = F.format_string(
            "%s-%02d-%s", date_str.substr(8, 4), month, date_str.substr(1, 2)
        )
        return leading_date(iso)

    return F.array_max(
        F.transform(F.regexp_extract_all(html, F.lit(pattern)), parse_date)
    )


def _escape_payload(payload: ColumnOrName, layout: PageLayout) -> Column:
    """Losslessly escape JSON so its strings cannot close the script or match a marker or badge."""
    markers = (layout.start_marker, layout.end_marker)
    reserved = ("<", *markers, layout.initial_badge, layout.badge_prefix)
    escaped = payload = as_column(payload)
    for text in reserved:
        escaped = F.replace(
            escaped, F.lit(text), F.lit(text[:-1] + _json_escape(text[-1]))
        )
    # Searching is several times faster than replacing, and payloads rarely need escaping.
    needs_escaping = reduce(or_, [payload.contains(text) for text in reserved])
    return F.when(needs_escaping, escaped).otherwise(payload)


def _json_escape(character: str) -> str:
    return "".join(
        f"\\u{unit}" for unit in character.encode("utf-16-be").hex(" ", 2).split()
    )


def _replace_all(text: ColumnOrName, pattern: str, replacement: ColumnOrName) -> Column:
    """Like ``regexp_replace``, but treat ``$`` and backslashes in the replacement as literals."""
    return F.call_function("array_join", F.split(text, pattern), replacement)


def _regex_escape(text: str) -> str:
    """Escape ``text`` for literal matching in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _badge_patterns(layout: PageLayout) -> tuple[str, str]:
    """Return the dated and initial badge regexes, kept separate for fast literal-prefix search."""
    date_pattern = r"\p{Nd}{2} [\p{L}\p{Nd}_]{3} \p{Nd}{4}"
    return _regex_escape(layout.badge_prefix) + date_pattern, _regex_escape(
        layout.initial_badge
    )
