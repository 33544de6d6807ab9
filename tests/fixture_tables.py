"""A hand-sized delivery folder. All rows are made up for the tests."""

from __future__ import annotations

import os

from revlens.sources import schemas

GIVEN_NAMES = [
    ("Mary", "F", 70, 1990), ("Mary", "M", 2, 1990), ("John", "M", 90, 1990),
    ("Jordan", "F", 10, 1990), ("Jordan", "M", 25, 1990), ("Casey", "F", 5, 1990),
    ("Casey", "M", 5, 1990), ("Jordan", "F", 20, 1991), ("John", "F", 1, 1991),
    ("Robert", "M", 40, 1991),
]

BUSINESSES = [("b1", "AZ"), ("b2", "NV"), ("b3", "ON"), ("b4", "EDH"), ("b5", "NY")]

REVIEWERS = [
    ("u1", "Mary", "2012-02-10"),
    ("u2", "J. Robert", "2012-02-29"),
    ("u3", "John Mary", "2013-05-01"),
    ("u4", "Casey", "2013-06-15"),
    ("u5", "Mary-Ann", "2013-06-30"),
    ("u6", "...", "2014-01-01"),
]

REVIEWS = [
    ("r1", "u1", "b1", 5.0, "2016-01-05", "Great food!"),
    ("r2", "u2", "b2", 4.0, "2016-01-05", "Great food!"),
    ("r3", "u1", "b3", 3.0, "2016-02-10", "Trip north"),
    ("r4", "u3", "b1", 1.0, "2016-04-30", "Don't go.\nEVER"),
    ("r5", "u4", "b3", 2.0, "2016-02-29", "so-so"),
    ("r6", "u5", "b1", 4.0, "2016-04-01", "No name match"),
    ("r7", "u2", "b5", 5.0, "2016-04-02", "Unmapped state"),
    ("r8", "u3", "b2", 5.0, "2016-01-20", "great   FOOD"),
    ("r9", "u9", "b2", 2.0, "2016-01-21", "Orphan author"),
]

REGIONS = [
    ("UK", s) for s in "KHL NTH HAM MLN SCB FIF ELN EDH XGL".split()
] + [
    ("USA", s) for s in "SC NC AZ MN AK FL TX PA NM AL IL CA WI NV TAM".split()
] + [("DEU", s) for s in "BW NW RP".split()] + [("CAN", s) for s in "QC ON".split()]

VECTOR_LINES = [("food 0.1 0.2",), ("great 0.3 0.4",)]


def write(spark, folder: str, reviews=REVIEWS, tips=None, vector_lines=VECTOR_LINES) -> str:
    """Write the tables as ``<folder>/<table>.parquet`` and return the folder."""
    os.makedirs(folder, exist_ok=True)
    rows = {
        "given_names": GIVEN_NAMES,
        "businesses": [
            (b, f"Biz {b}", "Town", s, "", 0.0, 0.0, 3.0, 1, 1, "Food", None) for b, s in BUSINESSES
        ],
        "reviewers": [(u, n, m, 1, 0, 3.0, []) for u, n, m in REVIEWERS],
        "reviews": [(r, u, b, s, 0, 0, 0, t, d) for r, u, b, s, d, t in reviews],
        "tips": tips
        if tips is not None
        else [(u, b, t, d, 0) for _, u, b, _, d, t in reviews],
        "state_regions": REGIONS,
        "vector_lines": vector_lines,
    }
    for table, data in rows.items():
        df = spark.createDataFrame(data, schemas.BY_TABLE[table])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet"))
    return folder
