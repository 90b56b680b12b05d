"""One name per ground, whatever spelling a match was stored with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease import oracle as sql
from crease.functions import strip_quotes_and_space


def canonical_venues(matches: DataFrame) -> DataFrame:
    """Every stored ``venue`` with the ``ground`` it stands for and the ``matches`` stored with it.

    Spellings are one ground if they differ only in case, quotes and padding. A name without a comma also
    joins the one ground whose name continues it after a comma (``Lord's`` and ``Lord's, London``). If
    several do, nobody can tell which is meant, and it stays a ground of its own. A ground goes by the
    spelling of most matches, and by the first in code point order among equals.

    Matches are counted by id, so reloaded copies change nothing. All counts are aggregates that each
    task combines first; the joins are between lists of names.
    """
    plain = strip_quotes_and_space(F.col("venue"))
    stored = matches.where("venue IS NOT NULL").select("id", "venue").distinct()
    stored = stored.select("id", "venue", plain.alias("plain"), F.lower(plain).alias("form"))

    forms = stored.select("form").distinct()
    comma = F.instr("form", ",")
    longer = (
        forms.where((comma > 0) & (comma < F.length("form")))
        .groupBy(F.substring_index("form", ",", 1).alias("short"))
        .agg(F.count("*").alias("n"), F.min("form").alias("continued"))
        .where("n = 1")
    )
    joined = forms.join(longer, (comma == 0) & (forms["form"] == longer["short"]), "left")
    grounds = joined.select("form", F.coalesce("continued", "form").alias("key"))

    spelled = stored.join(grounds, "form")
    votes = spelled.groupBy("key", "plain").agg(F.countDistinct("id").alias("n"))
    names = votes.groupBy("key").agg(F.min(F.struct(-F.col("n"), "plain")).getField("plain").alias("ground"))
    counts = spelled.groupBy("venue", "key").agg(F.count("*").alias("matches"))
    return counts.join(names, "key").select("venue", "ground", "matches")


CANONICAL_VENUES_SQL = f"""
WITH stored AS (
  SELECT DISTINCT id, venue, {sql.strip_sql('venue')} AS plain, lower({sql.strip_sql('venue')}) AS form
  FROM matches WHERE venue IS NOT NULL
), forms AS (SELECT DISTINCT form FROM stored),
grounds AS (
  SELECT s.form, CASE WHEN NOT contains(s.form, ',') AND COUNT(l.form) = 1 THEN MIN(l.form) ELSE s.form END AS key
  FROM forms s LEFT JOIN forms l ON starts_with(l.form, s.form || ',') AND length(l.form) > length(s.form) + 1
  GROUP BY s.form
), votes AS (
  SELECT key, plain, COUNT(DISTINCT id) AS n FROM stored JOIN grounds USING (form) GROUP BY key, plain
), names AS (
  SELECT key, plain AS ground FROM votes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY key ORDER BY n DESC, plain) = 1
)
SELECT venue, ground, COUNT(DISTINCT id) AS matches
FROM stored JOIN grounds USING (form) JOIN names USING (key)
GROUP BY venue, ground
"""
