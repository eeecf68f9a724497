"""Months in which a department's pace of commissioning changed.

Spark reduces the points to one count per department and month. Each
department's short series is then divided into stretches of steady pace by an
exact dynamic program, all departments side by side.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borneflow.functions.dates import strict_date
from borneflow.operators.analytics import place_in_communes

FIRST_MONTH, LAST_MONTH = dt.date(2014, 1, 1), dt.date(2025, 5, 1)
SHORTEST = 12


def steady_stretches(counts: list[int], shortest: int = SHORTEST) -> list[int]:
    """First places of the stretches that minimise the squared distances to
    their means plus ``2 ln(N) v`` per stretch, ``v`` being half the mean
    squared step of the series. Ties go to fewer stretches, then to the
    earliest breaks. A series shorter than two stretches is one.

    Squared distances are whole numbers here, scaled by the common multiple of
    all lengths, so ties are exact."""
    n = len(counts)
    scale = math.lcm(*range(1, n + 1))
    sums, squares = [0], [0]
    for c in counts:
        sums.append(sums[-1] + c)
        squares.append(squares[-1] + c * c)

    def spread(i: int, j: int) -> int:
        return ((j - i) * (squares[j] - squares[i]) - (sums[j] - sums[i]) ** 2) * (scale // (j - i))

    # rest[i]: least spread of the places from i on in the given number of stretches, and the next break.
    rest = {i: (spread(i, n), n) for i in range(n) if n - i >= shortest or i == 0}
    tables = [rest]
    cost = {(i, j): spread(i, j) for i in range(n) for j in range(i + shortest, n)}
    while len(tables) < n // shortest:
        room = n - (len(tables)) * shortest
        rest = {
            i: min((cost[i, j] + rest[j][0], j) for j in range(i + shortest, room + 1) if j in rest)
            for i in range(room - shortest + 1)
        }
        tables.append(rest)
    steps = sum((b - a) ** 2 for a, b in zip(counts, counts[1:], strict=False))
    penalty = math.log(n) * steps / max(n - 1, 1)
    best = min(range(len(tables)), key=lambda k: (tables[k][0][0] / scale + (k + 1) * penalty, k))
    starts = [0]
    for table in reversed(tables[1 : best + 1]):
        starts.append(table[starts[-1]][1])
    return starts


def commissioning_breaks(latest: DataFrame, communes: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """For every department of ``communes`` its stretches of steady pace from
    ``first`` to ``last`` month: their first and last month, the points
    commissioned and their mean per month. ``latest`` has one row per point;
    points without a readable date or a known commune don't count."""
    size = (last.year - first.year) * 12 + last.month - first.month + 1
    placed = place_in_communes(latest.select("code_insee_commune", "date_mise_en_service"), communes, ("code_insee", "code_departement"))
    day = strict_date("date_mise_en_service")
    place = (F.year(day) - first.year) * 12 + F.month(day) - first.month
    monthly = placed.select("code_departement", place.alias("place")).where(F.col("place").between(0, size - 1)).groupBy("code_departement", "place").count()
    every = communes.select("code_departement", F.lit(0).alias("place"), F.lit(0).cast("long").alias("count")).distinct()

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [0] * size
        for r in rows.itertuples():
            counts[r.place] += r.count
        starts = steady_stretches(counts)
        ends = [*starts[1:], size]
        return pd.DataFrame(
            {
                "code_departement": rows["code_departement"].iloc[0],
                "start": starts,
                "months": [b - a for a, b in zip(starts, ends, strict=True)],
                "n_points": [sum(counts[a:b]) for a, b in zip(starts, ends, strict=True)],
            }
        )

    found = monthly.unionByName(every).groupBy("code_departement").applyInPandas(divide, "code_departement string, start int, months int, n_points long")
    begin = F.add_months(F.lit(first), F.col("start"))
    return found.select(
        "code_departement",
        begin.alias("from_month"),
        F.add_months(begin, F.col("months") - 1).alias("to_month"),
        "n_points",
        (F.col("n_points") / F.col("months")).alias("per_month"),
    )
