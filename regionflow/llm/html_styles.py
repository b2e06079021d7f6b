"""Determine which elements are hidden by a page's embedded style sheets.

Only an unconditional ``display: none`` with a plain selector, such as ``div.ad`` or ``#menu``, can
hide an element. Rules that show elements are applied wherever they might match, so ambiguity never
drops text. Conflicts are resolved by importance, specificity and order, as in the CSS cascade.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DISPLAY = re.compile(r"(?:^|;)\s*+display\s*+:\s*+([\w-]++)([^;]*+)")
_PLAIN_SELECTOR = re.compile(r"(?:[.#]?[\w-]++)++")
_CONDITION = re.compile(r"\[[^\]]*+\]?|\([^)]*+\)*+")
_SIMPLE_SELECTOR = re.compile(r"[.#:]?[\w-]++")
_COMBINATOR = re.compile(r"[\s>+~]++")
_UNIVERSAL_SELECTOR = "*"


class StyleSheet:
    """A page's ``display`` rules, indexed by tag, class or id selector."""

    def __init__(self) -> None:
        self._rules: dict[str, dict[frozenset[str], tuple]] = defaultdict(dict)
        self._order = count()

    def add(self, css: str, is_conditional: bool = False) -> None:
        """Add the rules from one ``style`` element, tolerating malformed CSS."""
        for selectors, declarations, is_nested in _rules(
            _COMMENT_OR_STRING.sub("", css)
        ):
            if matches := _DISPLAY.findall(declarations.lower()):
                value, suffix = max(
                    reversed(matches), key=lambda match: "important" in match[1]
                )
                if value != "none" or not (is_conditional or is_nested):
                    for selector in _CONDITION.sub(":if", selectors).split(","):
                        self._add_rule(
                            selector.strip(), value == "none", "important" in suffix
                        )

    def hides(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the highest-priority rule that may match the element hides it."""
        if not self._rules:
            return False
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        keys = {_UNIVERSAL_SELECTOR, tag, f"#{attributes.get('id', '')}", *classes}
        candidates = (rule for key in keys for rule in self._rules.get(key, {}).items())
        return max(
            (rank for required, rank in candidates if required <= keys),
            default=(False,),
        )[-1]

    def _add_rule(self, selector: str, hides: bool, is_important: bool) -> None:
        if hides and not _PLAIN_SELECTOR.fullmatch(selector):
            return
        prefixes = [part[0] for part in _SIMPLE_SELECTOR.findall(selector)]
        specificity = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count(":"),
            len(prefixes),
        )
        rank = (is_important, *specificity, next(self._order), hides)
        subject = _SIMPLE_SELECTOR.findall(_COMBINATOR.split(selector)[-1])
        keys = [
            part if part[0] in ".#" else part.lower()
            for part in subject
            if part[0] != ":"
        ]
        # CSS escapes are not decoded, so assume a selector containing one may match any element.
        required = frozenset(
            keys if keys and "\\" not in selector else [_UNIVERSAL_SELECTOR]
        )
        bucket = self._rules[min(required)]
        bucket[required] = max(bucket.get(required, rank), rank)


def _rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declarations, is_nested)`` for each CSS block."""
    open_blocks: list[str] = []
    for text, brace in _UP_TO_BRACE.findall(css):
        declarations, _, selectors = (
            text.rpartition(";") if brace == "{" else (text, "", "")
        )
        if open_blocks:
            yield open_blocks[-1], declarations, len(open_blocks) > 1
        if brace == "{":
            open_blocks.append(selectors)
        elif open_blocks:
            open_blocks.pop()
