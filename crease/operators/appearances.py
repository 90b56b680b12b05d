"""Team appearances: each match seen once from each side, and rolling form over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.workspace import checkpointed

FORM_EXCELLENT = "Excellent Form"
FORM_GOOD = "Good Form"
FORM_AVERAGE = "Average Form"
FORM_POOR = "Poor Form"


def sides(matches: DataFrame, *carry: str) -> DataFrame:
    """One row per side of every match row: ``team`` from team1, then from team2.

    ``unpivot`` reads the table once and expands each row in place (an ``Expand`` node), where a
    union of two selections would scan it twice. NULL teams are kept.
    """
    return matches.unpivot(
        ids=list(carry), values=["team1", "team2"], variableColumnName="side", valueColumnName="team"
    ).drop("side")


def team_appearances(matches: DataFrame) -> DataFrame:
    """match_id, season, date, team, winner and ``won`` (team equals winner exactly) per side."""
    return (
        sides(matches.withColumnRenamed("id", "match_id"), "match_id", "season", "date", "winner")
        .select(
            "match_id",
            "season",
            "date",
            "team",
            "winner",
            F.coalesce(F.col("team") == F.col("winner"), F.lit(False)).cast("int").alias("won"),
        )
    )


# A team-season's appearances in order: by date, then (for same-date rows, whose order is
# otherwise open) by match id, win flag and winner. Rows equal in all of it are copies.
GROUP_KEY = ["team", "season"]
FORM_ORDER = ["date", "match_id", "won", "winner"]
# Length of the rolling form window, in appearances.
FORM_SPAN = 5
# Copies of one appearance are written back out at most this many per chunk row.
COPY_CHUNK = 4096


def _last(values, k: int = FORM_SPAN - 1):
    """The last ``k`` elements of an array column; all of them when it is shorter."""
    return F.slice(values, F.greatest(F.size(values) - (k - 1), F.lit(1)), k)


def _total(values):
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _concat_lags(column: str, window: Window):
    """The arrays of the ``FORM_SPAN - 1`` rows before this one in ``window``, oldest first."""
    empty = F.array().cast("array<int>")
    return F.concat(*(F.coalesce(F.lag(column, k).over(window), empty) for k in range(FORM_SPAN - 1, 0, -1)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys`` where a NULL team matches a NULL team."""
    renamed = right.select(*(F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns))
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, cond, "left").drop(*(f"_right_{k}" for k in keys))


def form_runs(matches: DataFrame) -> DataFrame:
    """Team form over distinct appearances, with a ``copies`` count per row.

    Each output row stands for ``copies`` identical appearances that share ``wins_last_5``
    and ``cumulative_wins``; a key with more than four copies splits into up to five rows
    (its first four copies each see a different window, the rest all see five copies).

    Nothing is partitioned by team-season, so a team-season holding a large share of all rows
    (a NULL team, or many reloaded copies of one match) is spread over tasks:

    1. identical appearances are counted by a grouped aggregate, combined in each task first;
    2. the distinct keys are range partitioned in form order into blocks of bounded size;
    3. inside a block the four preceding results come from ``lag`` over the block's rows;
    4. for the first rows of a block they come from the tails of up to four earlier blocks,
       found by a window over block summaries (at most one row per block and team-season);
    5. running wins are a running sum over one row per (team, season, date), joined back.
    """
    keys = (
        team_appearances(matches)
        .groupBy(*GROUP_KEY, *FORM_ORDER)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # The block of a row comes from range bounds that Spark samples. Stored blocks are the same for
    # every step that reads them, also after an executor was lost.
    blocked = checkpointed(keys.repartitionByRange(*GROUP_KEY, *FORM_ORDER).withColumn("block", F.spark_partition_id()))

    in_block = Window.partitionBy(*GROUP_KEY, "block").orderBy(*FORM_ORDER)
    local = (
        blocked.withColumn("own", F.array_repeat(F.col("won"), F.least("copies", F.lit(FORM_SPAN - 1)).cast("int")))
        .withColumn("earlier", _concat_lags("own", in_block))
        .withColumn("before_in_block", _last(F.col("earlier")))
        .withColumn("through", _last(F.concat("before_in_block", "own")))
    )
    by_block = Window.partitionBy(*GROUP_KEY).orderBy("block")
    carries = (
        local.groupBy(*GROUP_KEY, "block")
        .agg(F.max_by("through", F.struct(*FORM_ORDER)).alias("tail"))
        .withColumn("earlier", _concat_lags("tail", by_block))
        .select(*GROUP_KEY, "block", _last(F.col("earlier")).alias("carry"))
    )
    per_date = blocked.groupBy(*GROUP_KEY, "date").agg(F.sum(F.col("won") * F.col("copies")).alias("date_wins"))
    running = per_date.select(
        *GROUP_KEY,
        "date",
        F.sum("date_wins")
        .over(Window.partitionBy(*GROUP_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint")
        .alias("cumulative_wins"),
    )

    placed = _null_safe_join(local, carries, [*GROUP_KEY, "block"])
    before = _last(F.concat(F.coalesce("carry", F.array().cast("array<int>")), "before_in_block"))
    won, copies = F.col("won"), F.col("copies")
    # Copy j (from 0) of a key sees j + 1 copies of itself and the last 4 - j earlier results.
    heads = [
        F.struct(
            F.when(copies > j, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n"),
            (won * (j + 1) + _total(_last(F.col("before"), FORM_SPAN - 1 - j))).alias("v"),
        )
        for j in range(FORM_SPAN - 1)
    ]
    rest = F.struct(
        F.greatest(copies - (FORM_SPAN - 1), F.lit(0)).cast("bigint").alias("n"),
        (won * FORM_SPAN).alias("v"),
    )
    slots = F.filter(F.array(*heads, rest), lambda s: s["n"] > 0)
    return (
        _null_safe_join(placed.withColumn("before", before), running, [*GROUP_KEY, "date"])
        .select(*GROUP_KEY, *FORM_ORDER, "cumulative_wins", F.explode(slots).alias("slot"))
        .select(
            *GROUP_KEY,
            *FORM_ORDER,
            F.col("slot.n").alias("copies"),
            F.col("slot.v").cast("bigint").alias("wins_last_5"),
            "cumulative_wins",
        )
    )


def form_label(wins_last_5):
    """'Excellent Form' for four or five wins in the last five, then Good, Average, Poor."""
    return (
        F.when(wins_last_5 >= 4, F.lit(FORM_EXCELLENT))
        .when(wins_last_5 == 3, F.lit(FORM_GOOD))
        .when(wins_last_5 == 2, F.lit(FORM_AVERAGE))
        .otherwise(F.lit(FORM_POOR))
    )


def team_form(matches: DataFrame) -> DataFrame:
    """Appearances with rolling five-match wins, running season wins and a form label.

    Per (team, season), appearances are ordered by date; same-date appearances are put in a
    fixed order (match id, win flag, then winner) so reruns agree. ``wins_last_5`` sums ``won``
    over this and up to four preceding appearances; ``cumulative_wins`` sums it over every
    appearance of the team-season up to and including this date, so same-date rows share it.

    One row per appearance, copies included. The form is computed by :func:`form_runs`; runs
    of copies are then written back out in chunks of at most ``COPY_CHUNK`` rows, which a
    shuffle of the chunk rows spreads over tasks, so no task emits all copies of a hot key.
    """
    chunk = F.col("chunk")
    return (
        form_runs(matches)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / COPY_CHUNK))))
        .withColumn("copies", F.least(F.col("copies") - chunk * COPY_CHUNK, F.lit(COPY_CHUNK)))
        .repartition(*GROUP_KEY, *FORM_ORDER, "wins_last_5", "chunk")
        .select(
            "match_id",
            "season",
            "date",
            "team",
            "winner",
            "won",
            "wins_last_5",
            "cumulative_wins",
            form_label(F.col("wins_last_5")).alias("current_form"),
            F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
        )
        .drop("copy")
    )


# The same transforms in DuckDB SQL, as an independent statement of them.
TEAM_APPEARANCES_SQL = """
SELECT id AS match_id, season, date, team1 AS team, winner, CAST(coalesce(team1 = winner, false) AS INTEGER) AS won
FROM matches
UNION ALL
SELECT id, season, date, team2, winner, CAST(coalesce(team2 = winner, false) AS INTEGER) FROM matches
"""

TEAM_FORM_SQL = f"""
SELECT *, CASE WHEN wins_last_5 >= 4 THEN 'Excellent Form' WHEN wins_last_5 = 3 THEN 'Good Form'
               WHEN wins_last_5 = 2 THEN 'Average Form' ELSE 'Poor Form' END AS current_form
FROM (
  SELECT match_id, season, date, team, winner, won,
         CAST(SUM(won) OVER (PARTITION BY team, season ORDER BY date, match_id, won, winner NULLS FIRST
                             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS wins_last_5,
         CAST(SUM(won) OVER (PARTITION BY team, season ORDER BY date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_wins
  FROM ({TEAM_APPEARANCES_SQL})
)
"""
