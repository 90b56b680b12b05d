"""Cleaning of the match table: flag dirt, normalise text, merge former names, drop reloaded copies.

The raw table is never changed in place; every step returns a new lazy DataFrame, and
``clean_match_table`` chains them in the order the flags need (flags look at the raw text,
before quotes and padding are removed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease import oracle as sql
from crease.functions import has_padding, strip_quotes_and_space
from crease.sources.tables import BALL_KEY, DELIVERY_COLUMNS, DELIVERY_TYPES, MATCH_COLUMNS, by_match

# Team columns, and the text columns that the cleaning looks at.
TEAM_COLUMNS = ("team1", "team2", "toss_winner", "winner")
TEXT_COLUMNS = ("team1", "team2", "toss_winner", "winner", "venue", "city")

# Ground names that leak into the team columns in place of a team.
GROUND_FRAGMENTS = ("Kesari Park", "Marigold", "Tamarind")

# Toss decisions; anything else in toss_decision is dirt.
TOSS_DECISIONS = ("bat", "field")

FLAG_COLUMNS = (
    "venue_in_team", "stray_quote", "padding", "former_name", "decision_as_winner", "invalid_decision",
)


def _any(conditions: Sequence[Column]) -> Column:
    result = F.lit(False)
    for condition in conditions:
        result = result | F.coalesce(condition, F.lit(False))
    return result


def _alias_prefix(column: str) -> str:
    return f"__alias_{column}"


def attach_alias_targets(df: DataFrame, aliases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``__alias_<c>`` per column: the canonical team when the value is a known alias, else NULL.

    The alias list has one row per former name, so the left joins keep every row exactly once.
    """
    for column in columns:
        target = aliases.select(F.col("alias").alias("__alias_key"), F.col("team").alias(_alias_prefix(column)))
        df = df.join(target, df[column] == target["__alias_key"], "left").drop("__alias_key")
    return df


def _drop_alias_targets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.drop(*[_alias_prefix(c) for c in columns])


def issue_flags(aliases_attached: bool = True) -> dict[str, Column]:
    """One boolean per kind of dirt; a test on NULL is False."""
    teams = [F.trim(F.col(c)) for c in ("team1", "team2")]
    flags = {
        "venue_in_team": _any([t.isin(*GROUND_FRAGMENTS) for t in teams]),
        "stray_quote": _any([F.col(c).contains('"') for c in TEXT_COLUMNS]),
        "padding": _any([has_padding(F.col(c)) for c in TEXT_COLUMNS]),
        "former_name": _any([F.col(_alias_prefix(c)).isNotNull() for c in TEAM_COLUMNS])
        if aliases_attached
        else F.lit(False),
        "decision_as_winner": _any([F.col("winner").isin(*TOSS_DECISIONS)]),
        "invalid_decision": _any([F.col("toss_decision").isNotNull() & ~F.col("toss_decision").isin(*TOSS_DECISIONS)]),
    }
    return flags


def _issue_count(flags: dict[str, Column]) -> Column:
    total = F.lit(0)
    for flag in flags.values():
        total = total + flag.cast("int")
    return total


def flag_match_issues(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every match row, unchanged, plus one flag per kind of dirt and ``issue_count``."""
    flagged = attach_alias_targets(matches, aliases, TEAM_COLUMNS)
    flags = issue_flags()
    flagged = flagged.withColumns(flags)
    flagged = flagged.withColumn("issue_count", _issue_count({f: F.col(f) for f in FLAG_COLUMNS}))
    return _drop_alias_targets(flagged, TEAM_COLUMNS).select(*matches.columns, *FLAG_COLUMNS, "issue_count")


def with_issue_count(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match rows plus ``issue_count`` only."""
    flagged = attach_alias_targets(matches, aliases, TEAM_COLUMNS)
    flagged = flagged.withColumn("issue_count", _issue_count(issue_flags()))
    return _drop_alias_targets(flagged, TEAM_COLUMNS)


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove every ``"`` and surrounding Unicode white space from ``columns`` of ``df``.

    Inner spaces, case and accents are kept; NULL stays NULL and a value that becomes empty
    stays ``''``. Idempotent.
    """
    return df.withColumns({c: strip_quotes_and_space(F.col(c)) for c in columns})


def normalize_match_text(matches: DataFrame) -> DataFrame:
    """:func:`normalize_text` over the six text columns of the match table."""
    return normalize_text(matches, TEXT_COLUMNS)


def canonical_teams(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace former franchise names in the team columns by their canonical names.

    Values are compared exactly (case, spaces and accents as stored); others, NULL included,
    are unchanged.
    """
    merged = attach_alias_targets(matches, aliases, TEAM_COLUMNS)
    merged = merged.withColumns({c: F.coalesce(F.col(_alias_prefix(c)), F.col(c)) for c in TEAM_COLUMNS})
    return _drop_alias_targets(merged, TEAM_COLUMNS).select(*matches.columns)


def keep_one_per_id(matches: DataFrame, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Keep, per id, the row with the fewest issues, then the smallest row column by column.

    The choice is a ``min`` over a struct of (issue_count, columns in table order): struct
    comparison is field by field with NULL first, and text compares by code point. As an
    aggregate it is computed partially before the shuffle, so an id with a very large number
    of copies never gathers its rows in one task (a ``row_number`` window would).
    """
    best = F.min(F.struct("issue_count", *columns)).alias("best")
    return matches.groupBy("id").agg(best).select(*[F.col(f"best.{c}").alias(c) for c in ("issue_count", *columns)])


def dedupe_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """One raw row per match id: the copy with the fewest issues, ties broken by the row itself."""
    kept = keep_one_per_id(with_issue_count(matches, aliases), matches.columns)
    return kept.select(*matches.columns)


def clean_match_table(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """One cleaned row per match: text normalised, former names merged, reloaded copies dropped.

    Issues are counted on the raw row; the copy to keep is then chosen among the cleaned rows
    (fewest issues, then smallest cleaned row). Output: the match columns, cleaned, plus the
    kept copy's ``issue_count``.
    """
    counted = with_issue_count(matches, aliases)
    cleaned = canonical_teams(normalize_match_text(counted), aliases)
    kept = keep_one_per_id(cleaned, matches.columns)
    return kept.select(*matches.columns, F.col("issue_count").cast("int").alias("issue_count"))


# The flags and the cleaned match table in DuckDB SQL, as an independent statement of them.
_ALIAS = "coalesce((SELECT a.team FROM team_aliases a WHERE a.alias = {c}), {c})"
_IS_ALIAS = "coalesce({c} IN (SELECT alias FROM team_aliases), false)"
_PADDED = f"coalesce(regexp_matches(@, '^{sql.WHITE_SPACE_CLASS}|{sql.WHITE_SPACE_CLASS}$'), false)"
_TEXT = ("team1", "team2", "toss_winner", "winner", "venue", "city")
_TEAMS = ("team1", "team2", "toss_winner", "winner")

FLAGGED_MATCHES_SQL = f"""
SELECT *, (CAST(venue_in_team AS INTEGER) + CAST(stray_quote AS INTEGER) + CAST(padding AS INTEGER)
           + CAST(former_name AS INTEGER) + CAST(decision_as_winner AS INTEGER)
           + CAST(invalid_decision AS INTEGER)) AS issue_count
FROM (
  SELECT *,
    coalesce(trim(team1, ' ') IN ('Kesari Park', 'Marigold', 'Tamarind'), false)
      OR coalesce(trim(team2, ' ') IN ('Kesari Park', 'Marigold', 'Tamarind'), false) AS venue_in_team,
    {' OR '.join(f"coalesce(contains({c}, '\"'), false)" for c in _TEXT)} AS stray_quote,
    {' OR '.join(_PADDED.replace('@', c) for c in _TEXT)} AS padding,
    {' OR '.join(_IS_ALIAS.format(c=c) for c in _TEAMS)} AS former_name,
    coalesce(winner IN ('bat', 'field'), false) AS decision_as_winner,
    coalesce(toss_decision IS NOT NULL AND toss_decision NOT IN ('bat', 'field'), false) AS invalid_decision
  FROM matches
)
"""

_STRIPPED = {c: sql.strip_sql(c) for c in _TEXT}
_CLEANED_COLUMNS = ", ".join(
    (_ALIAS.format(c=_STRIPPED[c]) if c in _TEAMS else _STRIPPED[c]) + f" AS {c}" if c in _TEXT else c
    for c in MATCH_COLUMNS
)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in MATCH_COLUMNS)

CLEAN_MATCH_TABLE_SQL = f"""
SELECT {', '.join(MATCH_COLUMNS)}, CAST(issue_count AS INTEGER) AS issue_count
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY issue_count, {_ORDER}) AS copy_rank
  FROM (SELECT {_CLEANED_COLUMNS}, issue_count FROM ({FLAGGED_MATCHES_SQL}))
)
WHERE copy_rank = 1
"""

FLAG_MATCH_ISSUES_SQL = FLAGGED_MATCHES_SQL

NORMALIZE_MATCH_TEXT_SQL = f"""
SELECT {', '.join((_STRIPPED[c] + ' AS ' + c) if c in _TEXT else c for c in MATCH_COLUMNS)} FROM matches
"""

CANONICAL_TEAMS_SQL = f"""
SELECT {', '.join((_ALIAS.format(c=c) + ' AS ' + c) if c in _TEAMS else c for c in MATCH_COLUMNS)} FROM matches
"""

DEDUPE_MATCHES_SQL = f"""
SELECT {', '.join(MATCH_COLUMNS)}
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY issue_count, {_ORDER}) AS copy_rank
      FROM ({FLAGGED_MATCHES_SQL}))
WHERE copy_rank = 1
"""


def clean_ball_table(deliveries: DataFrame, aliases: DataFrame) -> DataFrame:
    """One cleaned row per ball: text stripped, former team names merged, reloaded copies dropped.

    Of the copies of a ball the one with the fewest NULLs stays, then the smallest column by
    column, NULLs first.

    The balls of a match are brought together first. Spark keeps them there, ordered by ball, so that
    reports per innings or match neither move nor sort the balls again. Neighbouring balls are much alike
    and compress well when moved together. The ball's key is taken from the groups, so that filters on
    it reach the scan.
    """
    teams = ("batting_team", "bowling_team")
    balls = normalize_text(deliveries, [c for c, kind in deliveries.dtypes if kind == "string"])
    balls = attach_alias_targets(balls, aliases, teams)
    balls = balls.withColumns({c: F.coalesce(F.col(_alias_prefix(c)), F.col(c)) for c in teams})
    missing = F.lit(0)
    others = [c for c in deliveries.columns if c not in BALL_KEY]
    for column in others:
        missing = missing + F.col(column).isNull().cast("int")
    best = F.min(F.struct(missing.alias("missing"), *others)).alias("best")
    kept = by_match(balls, deliveries.count()).groupBy(*BALL_KEY).agg(best)
    return kept.select(*[F.col(f"best.{c}").alias(c) if c in others else F.col(c) for c in deliveries.columns])


def _clean_ball_column(column: str) -> str:
    if DELIVERY_TYPES[column] != "string":
        return column
    text = sql.strip_sql(column)
    return f"{_ALIAS.format(c=text) if column in ('batting_team', 'bowling_team') else text} AS {column}"


CLEAN_BALL_TABLE_SQL = f"""
SELECT {', '.join(DELIVERY_COLUMNS)}
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY {', '.join(BALL_KEY)}
    ORDER BY {' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in DELIVERY_COLUMNS)},
             {', '.join(f'{c} ASC NULLS FIRST' for c in DELIVERY_COLUMNS)}) AS copy_rank
  FROM (SELECT {', '.join(map(_clean_ball_column, DELIVERY_COLUMNS))} FROM deliveries)
)
WHERE copy_rank = 1
"""
