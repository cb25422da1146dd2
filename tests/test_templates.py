"""Template changes against a plain walk through each sender's files.  All files are made up."""

import datetime as dt
import random

from rostermill.operators.templates import header_templates, template_changes

HEADERS = [["ФИО", "Полис"], [" полис ", "фио", None, ""], ["Фио", "№\n полиса"], ["фио", "№  Полиса", "Пол"], None]


def test_changes_equal_a_walk_through_the_files(spark):
    pick = random.Random(2)
    files = [(f"f{k:03}", pick.choice(["a@x", "b@x", "", None]),
              dt.datetime(2026, 1, 1 + pick.randrange(6), pick.randrange(3)), pick.choice(HEADERS)) for k in range(120)]
    grid = spark.createDataFrame([(f, 0, r, c) for f, _, _, h in files for r, c in enumerate([["title"], h or ["x"]])],
                                 "file_id string, sheet_idx int, row_idx int, cells array<string>")
    headers = spark.createDataFrame([(f, 1) for f, _, _, h in files if h], "file_id string, header_row int")
    records = spark.createDataFrame([(f,) for f, _, _, h in files if h for _ in range(int(f[1:]) % 3)], "file_id string")
    landed = spark.createDataFrame([f[:3] for f in files], "file_id string, sender string, landed_at timestamp")
    got = {(r.sender, tuple(r.template)): (r.first_file, r.last_seen, r.files, r.records, r.added, r.removed)
           for r in template_changes(landed, header_templates(grid, headers), records).collect()}
    want, before = {}, {}
    for name, sender, at, header in sorted((f for f in files if f[1]), key=lambda f: (f[2], f[0])):
        template = tuple(sorted({" ".join(c.lower().split()) for c in header or [] if c and c.strip()}))
        old, n = before.get(sender), int(name[1:]) % 3 if header else 0
        new = [None, None] if old is None else [[t for t in template if t not in old], [t for t in old if t not in template]]
        row = want.setdefault((sender, template), [name, at, 0, 0, *new])
        row[1:4] = [at, row[2] + 1, row[3] + n]
        before[sender] = template
    assert got == {k: tuple(v) for k, v in want.items()}
