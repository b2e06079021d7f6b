"""Pure Python reference implementations of document processing, favoring clarity over scale."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

from regionflow.functions.markup import DEFAULT_LAYOUT as LAYOUT

_PAYLOAD_LINE = re.compile(r"^(const LIVE_\w+ = )(.*);$", re.MULTILINE)


def parse_json_object(text: str | None) -> dict | None:
    """Parse the entire text as a JSON object, returning None if it is not one."""
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def whole(value: object) -> int | None:
    """Convert an integral JSON number to an int, returning None for any other value."""
    return int(value) if type(value) in (int, float) and value == int(value) else None


def as_list(value: object) -> list:
    return value if isinstance(value, list) else []


def hotspots(report: dict) -> dict[str, int]:
    """Return total openings per state, sorted by state."""
    totals = Counter()
    for entry in as_list(report.get("job_openings_by_state")):
        fields = entry if isinstance(entry, dict) else {}
        state = fields.get("state")
        totals[state if isinstance(state, str) else ""] += (
            whole(fields.get("count")) or 0
        )
    return dict(sorted(totals.items()))


def stamp(timestamp: datetime) -> str:
    return f"{timestamp + timedelta(hours=5, minutes=30):%d %b %Y, %H:%M} IST"


def block(report: dict, timestamp: datetime) -> str:
    """Render a report's data block in the format of :func:`normalize_json_payloads`."""
    summary = report.get("summary")
    flows = report.get("migration_flows")
    return "\n".join(
        [
            LAYOUT.start_marker,
            f"// Last refreshed: {stamp(timestamp)}",
            f"const LIVE_SUMMARY = {_fingerprint({} if summary is None else summary)};",
            f"const LIVE_MIGRATION_FLOWS = {_fingerprint([] if flows is None else flows)};",
            f"const LIVE_JOB_HOTSPOTS = {_fingerprint(hotspots(report))};",
            f'const LAST_UPDATED = "{stamp(timestamp)}";',
            LAYOUT.end_marker,
        ]
    )


def normalize_json_payloads(text: str) -> str:
    """Replace each JSON payload in the text with a fingerprint of its parsed value."""
    return _PAYLOAD_LINE.sub(
        lambda match: f"{match[1]}{_fingerprint(json.loads(match[2]))};", text
    )


def expected_publish_result(
    html: str, report: dict, timestamp: datetime
) -> tuple[str, str]:
    """Return the expected action and HTML, in the format of :func:`normalize_json_payloads`."""
    action, html = _upsert_block(
        normalize_json_payloads(html), block(report, timestamp)
    )
    badge_pattern = (
        re.escape(LAYOUT.initial_badge) + r"|Live · Updated \d\d \w\w\w \d\d\d\d"
    )
    return action, re.sub(
        badge_pattern, LAYOUT.badge_prefix + stamp(timestamp).split(",")[0], html
    )


def _upsert_block(html: str, data_block: str) -> tuple[str, str]:
    if LAYOUT.start_marker in html:
        processed, remaining = "", html
        while True:
            before, _, after_start = remaining.partition(LAYOUT.start_marker)
            _, end_marker, after = after_start.partition(LAYOUT.end_marker)
            if not end_marker:
                return "replaced" if processed else "unclosed", processed + remaining
            processed = processed + before + data_block
            remaining = after
    for action, anchor in zip(("anchor", "script"), LAYOUT.anchors, strict=True):
        before, matched_anchor, after = html.partition(anchor)
        if matched_anchor:
            return action, f"{before}\n{data_block}\n\n{matched_anchor}{after}"
    return "none", html


def _fingerprint(value: object) -> str:
    return json.dumps(value).encode().hex()
