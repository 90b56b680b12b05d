"""Column expressions shared by the reports: exact rounding, cricket rules, text cleaning."""

from crease.functions.cricket import (
    NOT_CREDITED_KINDS,
    PHASE_DEATH,
    PHASE_MIDDLE,
    PHASE_POWERPLAY,
    credited_wicket,
    game_phase,
    is_boundary,
    is_credited,
    is_four,
    is_six,
    legal_ball,
    out_on_strike,
    valid_winner,
)
from crease.functions.rounding import r2, r2_decimal, to_double
from crease.functions.text import WHITE_SPACE, has_padding, strip_quotes_and_space, strip_white_space

__all__ = [
    "NOT_CREDITED_KINDS",
    "PHASE_DEATH",
    "PHASE_MIDDLE",
    "PHASE_POWERPLAY",
    "WHITE_SPACE",
    "credited_wicket",
    "game_phase",
    "has_padding",
    "is_boundary",
    "is_credited",
    "is_four",
    "is_six",
    "legal_ball",
    "out_on_strike",
    "r2",
    "r2_decimal",
    "strip_quotes_and_space",
    "strip_white_space",
    "to_double",
    "valid_winner",
]
