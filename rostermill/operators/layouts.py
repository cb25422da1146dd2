"""Roster layouts held as data.

Each insurer sends its list in one of sixteen sheet layouts.  A layout says
where the header is, which header keywords locate each field, which words mark
a footer row, and a few flags.  The normalization job joins these specs to the
files instead of running one code path per layout, so a new layout is a new
entry here and not a new branch in the plan.

Keyword lists are lower case.  ``fields`` maps a record field to keyword sets
tried in order; a header matches a set when it contains every keyword of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WHOLE = "whole"
SPLIT = "split"

_SPLIT_NAME = {
    "surname": [["фамилия"]],
    "given_name": [["имя"]],
    "patronymic": [["отчество"]],
}
_PSB_HOLDER = [["наименование", "страхователя"], ["наименование", "страхователь"], ["страхователь"]]

# Insurer label, header search and field keywords of every layout.
LAYOUTS: dict[str, dict] = {
    "reso": dict(
        insurer="Северный Щит", limit=20,
        variants=[dict(header=["фио", "полис"], name=WHOLE,
                       stop=["исполнител", "директор", "подпись", "от  имени"])],
        fields={"name": [["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["начало", "обслуж"]],
                "end": [["откреплен"], ["оконч", "обслуж"], ["окончан"]],
                "policyholder": [["страхователь"]]},
    ),
    "absolut": dict(
        insurer="Тихая Гавань", limit=15,
        variants=[dict(header=["фио", "полис"], name=WHOLE,
                       stop=["руководител", "директор", "подпись", "исп."])],
        fields={"name": [["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "начал"]], "end": [["дата", "оконч"]],
                "policyholder": [["страхователь"]]},
    ),
    "vsk": dict(
        insurer="Верста", limit=15,
        variants=[dict(header=["фио", "полис"], name=WHOLE,
                       stop=["руководител", "директор", "подпись", "исп.", "тел."])],
        fields={"name": [["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"]], "end": [["дата", "откреплен"]],
                "policyholder": [["холдинг"], ["место", "работ"]]},
    ),
    "energogarant": dict(
        insurer="Меридиан-Полис", limit=25,
        variants=[dict(header=["фио", "полис"], name=WHOLE,
                       stop=["итого", "всего", "с уважением", "директор", "начальник"])],
        fields={"name": [["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"]], "end": [["дата", "откреплен"]],
                "policyholder": [["место", "работ"], ["страхователь"]]},
    ),
    "sber": dict(
        insurer="Кедровый Двор", limit=20,
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["итого", "всего", "список", "заказчик"])],
        fields={**_SPLIT_NAME, "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "начал"]], "end": [["дата", "оконч"]],
                "policyholder": [["место", "работ"]]},
    ),
    "psb": dict(
        insurer="Полярная Опора", limit=20,
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["исполнител", "директор", "подпись", "начальник", "специалист"])],
        fields={**_SPLIT_NAME, "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"]], "end": [["дата", "откреп"]],
                "policyholder": _PSB_HOLDER},
    ),
    "yugoriya": dict(
        insurer="Ладья", limit=20,
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["югория", "директор", "подпись", "итого"])],
        fields={**_SPLIT_NAME, "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"]], "end": [["дата", "откреп"]],
                "policyholder": _PSB_HOLDER,
                "insurer": [["страховой", "компани"], ["страховая"]]},
    ),
    "luchi": dict(
        insurer="Светлый Берег", limit=25, raises=True,
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["итого", "всего", "генеральный", "директор"])],
        fields={**_SPLIT_NAME, "birth": [["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "начал"]], "end": [["последний", "день"]],
                "policyholder": [["место", "работ"]]},
    ),
    "kaplife": dict(
        insurer="Вектор Жизни", limit=20,
        variants=[
            dict(header=["фамилия", "полис"], name=SPLIT,
                 stop=["контакт-центр", "руководител", "исполнител", "медицинский"],
                 fields={**_SPLIT_NAME, "start": [["дата", "начал"]], "end": [["дата", "оконч"]]}),
            dict(header=["ф.и.о", "полис"], name=WHOLE, need_policy=True,
                 stop=["контакт-центр", "руководител", "исполнител"],
                 fields={"name": [["ф.и.о", "новая"], ["ф.и.о"]],
                         "start": [["дата", "прикрепл"]], "end": [["дата", "откреп"]]}),
        ],
        fields={"birth": [["дата", "рожд"]], "policy": [["полис"]],
                "policyholder": [["страхователь"]]},
    ),
    "ingos": dict(
        insurer="Опора-Гарант", limit=20, raises=True, preamble="ingos",
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["итого", "всего", "клиентов", "страница"])],
        fields={**_SPLIT_NAME, "birth": [["д.рожд"], ["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"]], "end": [["дата", "откреплен"]]},
    ),
    "soglasie": dict(
        insurer="Согласный Путь", limit=25, preamble="soglasie",
        variants=[dict(header=["фамилия", "полис"], name=SPLIT,
                       stop=["итого", "всего", "список", "согласие"])],
        fields={**_SPLIT_NAME, "birth": [["д/р"], ["дата", "рожд"]], "policy": [["полис"]]},
    ),
    "euroins": dict(
        insurer="Евразия-Полис", limit=20, preamble="euroins",
        variants=[
            dict(header=["ф.и.о", "полис"], name=WHOLE,
                 stop=["рамках", "программ", "руководител", "исполнител", "*"]),
            dict(header=["фио", "полис"], name=WHOLE,
                 stop=["рамках", "программ", "руководител", "исполнител", "*"]),
        ],
        fields={"name": [["ф.и.о"], ["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]]},
    ),
    "renins": dict(
        insurer="Новый Рассвет", limit=25, preamble="renins", min_name_len=5, numbered=True,
        variants=[
            dict(header=["фамилия", "полис"], name=WHOLE,
                 stop=["руководител", "исполнител", "директор"]),
            dict(header=["фио", "полис"], name=WHOLE,
                 stop=["руководител", "исполнител", "директор"]),
        ],
        fields={"name": [["фамилия"], ["фио"]], "birth": [["дата", "рожд"]], "policy": [["полис"]]},
    ),
    "zetta": dict(
        insurer="Зенит Жизнь", limit=25, preamble="zetta", terminator=True,
        variants=[
            dict(header=["фио", "полис"], name=WHOLE,
                 stop=["итого", "всего", "клиентов", "программа"]),
            dict(header=["фамилия имя", "полис"], name=WHOLE,
                 stop=["итого", "всего", "клиентов", "программа"]),
        ],
        fields={"name": [["фио"], ["фамилия имя"], ["фамилия"]], "birth": [["дата", "рожд"]],
                "policy": [["полис"], ["номер"]]},
    ),
    "alfa": dict(
        insurer="Альтаир Страхование", limit=30, stacked=True, numbered=True,
        variants=[dict(header=["фио", "полис"], name=WHOLE,
                       stop=["№ п/п", "список", "альфастрахование"])],
        fields={},
    ),
    "generic": dict(
        insurer="Неизвестна (generic)", limit=25, preamble="generic", row_first=True,
        variants=[
            dict(header=["фио", "полис"], name=WHOLE,
                 stop=["итого", "всего", "клиентов", "программа"]),
            dict(header=["фамилия", "имя"], name=SPLIT,
                 stop=["итого", "всего", "генеральный", "директор", "страница"]),
        ],
        fields={"name": [["фио"]], **_SPLIT_NAME,
                "birth": [["д/р"], ["д.рожд"], ["дата", "рожд"]], "policy": [["полис"]],
                "start": [["дата", "прикрепл"], ["дата", "начал"], ["начало"]],
                "end": [["дата", "откреплен"], ["дата", "оконч"], ["последний"], ["конец"]],
                "insurer": [["страхов", "компан"]],
                "policyholder": [["место", "работ"], ["страхователь"]]},
    ),
}

# Detected format names that share a layout.
FORMAT_ALIASES = {"generic_fio": "generic", "generic_fio_split": "generic"}

# Preamble row limits of the layouts that read values above the header.
PREAMBLE_ROWS = {"ingos": 15, "soglasie": 15, "euroins": 15, "renins": 25, "zetta": 20, "generic": 20}

FIELDS = ["name", "surname", "given_name", "patronymic", "birth", "policy", "start", "end",
          "policyholder", "insurer"]

# Roles of the stacked (block) header layout and their default columns.
STACKED_DEFAULTS = {"ordinal": 0, "policy": 1, "name": 2, "birth": 3, "group": 5, "start": 6, "end": 7}

# Program-column header keywords, best first; shared by block headers and policy comments.
COMMENT_HEADER_KEYWORDS = [
    "вид медицинского обслуживания", "наименование программы дмс", "программа дмс",
    "вид обслуживания", "программа страхования", "группа, № договора", "программа",
]
# Words that mark a long prose cell as a program description.
COMMENT_TEXT_KEYWORDS = ["поликлиническое", "амбулаторно", "стоматологическое", "программа"]

MAX_HEADER_SCAN = max(spec["limit"] for spec in LAYOUTS.values())


def layout_of(fmt_col):
    """Column expression mapping a detected format to its layout code."""
    from pyspark.sql import functions as F
    expr = F.col(fmt_col) if isinstance(fmt_col, str) else fmt_col
    for alias, layout in FORMAT_ALIASES.items():
        expr = F.when(expr == alias, F.lit(layout)).otherwise(expr)
    return expr


def header_specs(spark: SparkSession) -> DataFrame:
    """One row per (layout, variant): header keywords, row limit and row rules."""
    rows = []
    for code, spec in LAYOUTS.items():
        for v, var in enumerate(spec["variants"], start=1):
            rows.append((code, v, var["header"], spec["limit"], var["name"], var["stop"],
                         bool(var.get("need_policy", False)), bool(spec.get("row_first", False)),
                         spec["insurer"], int(spec.get("min_name_len", 0)),
                         bool(spec.get("numbered", False)), bool(spec.get("terminator", False)),
                         bool(spec.get("raises", False)), bool(spec.get("stacked", False)),
                         spec.get("preamble")))
    schema = T.StructType([
        T.StructField("layout", T.StringType()), T.StructField("variant", T.IntegerType()),
        T.StructField("header_keywords", T.ArrayType(T.StringType())),
        T.StructField("row_limit", T.IntegerType()), T.StructField("name_mode", T.StringType()),
        T.StructField("stop_words", T.ArrayType(T.StringType())),
        T.StructField("need_policy", T.BooleanType()), T.StructField("row_first", T.BooleanType()),
        T.StructField("insurer_label", T.StringType()), T.StructField("min_name_len", T.IntegerType()),
        T.StructField("numbered", T.BooleanType()), T.StructField("terminator", T.BooleanType()),
        T.StructField("raises", T.BooleanType()), T.StructField("stacked", T.BooleanType()),
        T.StructField("preamble", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def field_specs(spark: SparkSession) -> DataFrame:
    """One row per (layout, variant, field, set_rank) with the keywords of that set."""
    rows = []
    for code, spec in LAYOUTS.items():
        for v, var in enumerate(spec["variants"], start=1):
            fields = {**spec["fields"], **var.get("fields", {})}
            for field, sets in fields.items():
                for rank, kws in enumerate(sets, start=1):
                    rows.append((code, v, field, rank, kws))
    return spark.createDataFrame(
        rows, "layout string, variant int, field string, set_rank int, keywords array<string>")
