"""People and days of cover against plain Python on random rows.  All people are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from rostermill.operators import graph, people

SINCE, UNTIL = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
DAYS = [SINCE + dt.timedelta(k) for k in range(365)]


def row(name, birth, policy, start, end, insurer, clinic, processed, batch):
    def text(d):
        return d.strftime("%d.%m.%Y") if isinstance(d, dt.date) else d
    return (name, text(birth), policy, text(start), text(end), insurer, None, clinic, None, None, None, processed, batch)


def random_rows(seed, n=400):
    pick = random.Random(seed)
    day = lambda low, high: SINCE + dt.timedelta(pick.randrange(low, high))
    rows = []
    for _ in range(n):
        start = pick.choice([None, "н/д", *[day(-90, 400) for _ in range(6)]])
        end = pick.choice([None, "бессрочно", *[day(-30, 500) for _ in range(6)]])
        rows.append(row(pick.choice(["Ёлкина Анна", "ЕЛКИНА  АННА", "Котов Олег", ""]),
                        pick.choice([dt.date(1980, 1, 2), dt.date(1990, 3, 4), "31.02.1990", None]),
                        pick.choice(["1", "2", None]), start, end, pick.choice(["A", "B", None]),
                        pick.choice(["Исток", "исток ", "Прибой", "", None]), day(0, 5), pick.randrange(4)))
    return rows + rows[:30]


def name_of(r):
    return " ".join(r[0].split()).upper().replace("Ё", "Е")


def date_of(text):
    try:
        return dt.datetime.strptime(text or "", "%d.%m.%Y").date()
    except ValueError:
        return None


def plain_spells(rows):
    """(row, clinic, first, last) of every attachment, by comparing it with every detachment."""
    for r in rows:
        clinic = (r[7] or "").strip().upper()
        if clinic:
            ends = [date_of(r[4])]
            for d in rows:
                if not (d[7] or "").strip() and (name_of(d), d[2] or "", d[5]) == (name_of(r), r[2] or "", r[5]) \
                        and d[11:] >= r[11:]:
                    ends.append(date_of(d[4]) or date_of(d[3]) or d[11])
            yield r, clinic, date_of(r[3]), min((e for e in ends if e), default=None)


def covered(rows, owner):
    """Covered days of the period by owner and insurer or clinic."""
    found = defaultdict(set)
    for r, clinic, first, last in plain_spells(rows):
        found[owner(r, clinic)] |= {d for d in DAYS if (first or d) <= d <= (last or d)}
    return found


def test_long_chains_and_stars_are_single_groups(spark):
    edges = [(i, i + 1) for i in range(80)] + [(100, k) for k in range(101, 150)] + [(7, 7)]
    found = graph.connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 81 + 50 and len({r.label for r in found}) == 2
