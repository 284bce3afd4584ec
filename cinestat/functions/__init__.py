"""Column expressions shared by the operators."""

from cinestat.functions.numeric import (
    clamp,
    clamp_roi,
    finite_or_null,
    millions,
    parse_number,
    round_half_even,
    shown_amount,
)
from cinestat.functions.text import (
    comma_tokens,
    scope_slug,
    strip_ws,
)

__all__ = [
    "clamp",
    "clamp_roi",
    "comma_tokens",
    "finite_or_null",
    "millions",
    "parse_number",
    "round_half_even",
    "scope_slug",
    "shown_amount",
    "strip_ws",
]
