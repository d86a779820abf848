"""Generate candidate PII spans from a text and extract their span-level features."""

import ipaddress
import re
from bisect import bisect_right
from collections.abc import Iterator

from tillstream.llm.pii_patterns import extract_digits, passes_luhn
from tillstream.llm.semi_markov import Segment
from tillstream.tasks import register_pickle_by_value

MAX_ENTITY_TOKENS = 7
MAX_ENTITY_CHARS = 512

# Every entity contains an anchor: a digit, an at sign (possibly obfuscated), or an honorific.
ANCHOR_PATTERN = (
    r"[0-9@]|[\[(](?:at|AT)[\])]|\b(?:Dr|Frau|Herr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.? [A-Z]"
)

_ANCHOR_RE = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_RE = re.compile(
    r"\(\w{1,5}\)|\[\w{2,3}\]|\+?\w++(?:(?:[-./@+%]|::?(?=[0-9a-f]{1,4}\b(?![-.]\w)))\w++)*+"
)
_SHAPE_SUBSTITUTIONS = (
    (re.compile(r"(?<!\w)(?=\w*[0-9])(?=\w*[A-Za-z])\w{16,}"), "#"),
    (re.compile(r"[^\W\dA-Z_]+"), "a"),
    (re.compile("[A-Z]+"), "A"),
    (re.compile(r"\d"), "9"),
)
_NUMBER_RE = re.compile("9+")
_IBAN_RE = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_IP_ADDRESS_RE = re.compile("[0-9a-fA-F]*[.:][0-9a-fA-F.:]{5,}")


def compute_iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _get_passed_check(span: str, digits: str) -> str:
    normalized = span.replace(" ", "").replace("-", "")
    if 13 <= len(digits) <= 19 and normalized.replace(".", "") == digits:
        return "luhn" if passes_luhn(digits) else "luhn failed"
    if _IBAN_RE.fullmatch(normalized):
        return "iban" if compute_iban_remainder(normalized) == 1 else "iban failed"
    if _IP_ADDRESS_RE.fullmatch(span):
        try:
            return f"ip{ipaddress.ip_address(span).version}"
        except ValueError:
            return "ip failed"
    return ""


def _get_token_shape(token: str) -> str:
    for pattern, symbol in _SHAPE_SUBSTITUTIONS:
        token = pattern.sub(symbol, token)
    return token


class TokenizedText:
    """A text and its token offsets. Tokens are words, or numbers and addresses including internal punctuation."""

    def __init__(self, text: str):
        self.text = text
        spans = [token.span() for token in _TOKEN_RE.finditer(text)]
        self.starts = [start for start, _ in spans]
        self.ends = [end for _, end in spans]

    def _describe(self, index: int) -> tuple[str, str, str, str]:
        """Return a token's normalized form, shape, short shape (digit runs collapsed) and preceding separator."""
        if not 0 <= index < len(self.starts):
            return "", "a", "a", " "
        token = self.text[self.starts[index] : self.ends[index]]
        shape = "a" if token.isalpha() and token.islower() else _get_token_shape(token)
        separator = (
            self.text[self.ends[index - 1] : self.starts[index]] if index else " "
        )
        return (
            token.lower() if "9" not in shape and "#" not in shape else shape,
            shape,
            _NUMBER_RE.sub("9", shape),
            separator,
        )

    def _features(
        self, start: int, end: int, token_features: dict[int, tuple[str, str, str, str]]
    ) -> tuple:
        span = self.text[self.starts[start] : self.ends[end - 1]]
        digits = extract_digits(span)
        shape = token_features[start][1] + "".join(
            [token_features[i][3] + token_features[i][1] for i in range(start + 1, end)]
        )
        short_shape = _NUMBER_RE.sub("9", shape)
        prev_word, _, prev_short_shape, _ = token_features[start - 1]
        values = (
            None,
            shape,
            short_shape,
            (len(digits), end - start, "a" in shape or "A" in shape or "#" in shape),
            (len(span).bit_length(), end - start, "#" in shape, "@" in shape),
            _get_passed_check(span, digits),
            token_features[start][0],
            token_features[end - 1][0],
            span[:3] if "#" in shape else None,
            prev_word,
            token_features[start - 2][0],
            token_features[end][0],
            (prev_word, short_shape),
            (prev_short_shape, token_features[start][3], token_features[start][2]),
            (
                token_features[end - 1][2],
                token_features[end][3],
                token_features[end][2],
            ),
        )
        return tuple(enumerate(values))

    def segments(self) -> Iterator[Segment]:
        """Yield every token span that contains an anchor and fits the length limits, ordered by end position."""
        anchor_indices = {
            bisect_right(self.ends, anchor.start())
            for anchor in _ANCHOR_RE.finditer(self.text)
        }
        anchors, token_features = sorted(anchor_indices - {len(self.ends)}), {}
        for anchor, next_anchor in zip(anchors, [*anchors[1:], len(self.ends)]):
            context_window = range(
                anchor - MAX_ENTITY_TOKENS - 1, anchor + MAX_ENTITY_TOKENS + 1
            )
            token_features = {
                i: token_features.get(i) or self._describe(i) for i in context_window
            }
            for end in range(
                anchor + 1, min(anchor + MAX_ENTITY_TOKENS, next_anchor) + 1
            ):
                for start in range(max(end - MAX_ENTITY_TOKENS, 0), anchor + 1):
                    if self.ends[end - 1] - self.starts[start] <= MAX_ENTITY_CHARS:
                        yield Segment(
                            start, end, self._features(start, end, token_features)
                        )


register_pickle_by_value(__name__)
