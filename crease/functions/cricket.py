"""Cricket rules as column expressions over the ``deliveries`` and ``matches`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds that do not count as the bowler's wicket.
NOT_CREDITED_KINDS = ("run out", "retired hurt", "obstructing the field")

# Values that leak into the winner column but name no team.
NON_TEAM_WINNERS = ("bat", "field", "NA")

# Game phases by over number (overs counted from 1 to 20 in the phase reports).
PHASE_POWERPLAY = "Powerplay"
PHASE_MIDDLE = "Middle Overs"
PHASE_DEATH = "Death Overs"

# Extras that do not count as a legal ball of the over.
ILLEGAL_EXTRAS = ("wides", "noballs")


def is_credited() -> Column:
    """A wicket the bowler is credited with, as a filter: plain comparisons that reach the Parquet scan.

    A dismissal of a kind other than the uncredited ones. A wicket with a NULL kind is not credited.
    """
    kind = F.col("dismissal_kind")
    return (F.col("is_wicket") == 1) & kind.isNotNull() & ~kind.isin(*NOT_CREDITED_KINDS)


def credited_wicket() -> Column:
    """:func:`is_credited` as a value: False instead of NULL."""
    return F.coalesce(is_credited(), F.lit(False))


def out_on_strike() -> Column:
    """The row dismisses its own striker (any kind, run outs included)."""
    return F.coalesce((F.col("is_wicket") == 1) & (F.col("player_dismissed") == F.col("batter")), F.lit(False))


def is_four() -> Column:
    return F.coalesce(F.col("batsman_runs") == 4, F.lit(False))


def is_six() -> Column:
    return F.coalesce(F.col("batsman_runs") == 6, F.lit(False))


def is_boundary() -> Column:
    return F.coalesce(F.col("batsman_runs").isin(4, 6), F.lit(False))


def legal_ball() -> Column:
    """Counts towards the six balls of an over; a NULL extras type counts as legal."""
    return F.coalesce(~F.col("extras_type").isin(*ILLEGAL_EXTRAS), F.lit(True))


def game_phase(over: Column | None = None) -> Column:
    """Phase label for overs 1-20; NULL outside, so callers drop those rows."""
    over = F.col("over_number") if over is None else over
    return (
        F.when(over.between(1, 6), F.lit(PHASE_POWERPLAY))
        .when(over.between(7, 15), F.lit(PHASE_MIDDLE))
        .when(over.between(16, 20), F.lit(PHASE_DEATH))
    )


def valid_winner(winner: Column | None = None, reject_empty: bool = False) -> Column:
    """The winner names a team: not NULL and not one of the leaked non-team values."""
    winner = F.col("winner") if winner is None else winner
    ok = winner.isNotNull() & ~winner.isin(*NON_TEAM_WINNERS)
    if reject_empty:
        ok = ok & (winner != F.lit(""))
    return F.coalesce(ok, F.lit(False))
