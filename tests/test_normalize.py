"""Normalization of hand-built grids in a few layouts, odd rows included."""

from rostermill.operators import detect, enrich, normalize

GRID = "file_id string, sheet_idx int, row_idx int, cells array<string>"
FMT = "file_id string, format string"


def grid(spark, file_id, rows, sheet=0):
    return spark.createDataFrame([(file_id, sheet, i, r) for i, r in enumerate(rows)], GRID)


def records(spark, sheet_rows, fmt):
    f = spark.createDataFrame(fmt, FMT)
    out = normalize.normalize_rosters(sheet_rows, f).orderBy("file_id", "row_idx").collect()
    return [r.asDict() for r in out]


def test_whole_name_layout(spark):
    rows = [["Северный Щит: список"], [], ["№", "ФИО", "Дата рождения", "№ полиса", "Начало обслуживания",
                                          "Окончание обслуживания", "Страхователь"],
            ["1", " иванов иван \t", "1.2.1990", "007.0", "2026-03-01", "01.03.2027", "ООО Ромашка"],
            ["2", "Директоров Пётр", "01.01.1980", "1", None, None, None],   # stop word inside a surname
            ["3", None, "01.01.1980", "1"],                                  # blank name
            ["4", "Петров", None, "42"],                                     # ragged row
            [], ["Исполнитель: Сидорова"]]
    got = records(spark, grid(spark, "f1", rows), [("f1", "reso")])
    assert [r["full_name"] for r in got] == ["ИВАНОВ ИВАН", "ПЕТРОВ"]
    first = got[0]
    assert (first["birth_date"], first["policy_no"], first["coverage_start"], first["coverage_end"]) == \
        ("01.02.1990", "007", "01.03.2026", "01.03.2027")
    assert first["insurer"] == "Северный Щит" and first["policyholder"] == "ООО Ромашка"
    assert got[1]["coverage_start"] is None


def test_split_layout_and_repeats(spark):
    rows = [["№ п/п", "№ полиса", "Фамилия", "Имя", "Отчество", "Дата рождения", "Дата начала",
             "Дата окончания", "Место работы"],
            ["1", "5", "Иванов", "Иван", None, "1990-01-02", "1.1.2026", "31.12.2026", "АО Ласточка"],
            ["1", "5", "Иванов", "Иван", None, "1990-01-02", "1.1.2026", "31.12.2026", "АО Ласточка"],
            ["Итого", "", "Итого"]]
    got = records(spark, grid(spark, "f2", rows), [("f2", "sber")])
    assert [r["full_name"] for r in got] == ["ИВАНОВ ИВАН", "ИВАНОВ ИВАН"]   # repeats stay


def test_block_layout(spark):
    head = ["№ п/п", "№ полиса", "ФИО", "Дата рождения", "Адрес", "Группа, № договора", "Период с",
            "Период по", "Вид медицинского обслуживания"]
    sub = [None, None, None, None, None, None, "с", "по"]
    rows = [["Альтаир Страхование"], head, sub,
            ["1.0", "11", "Орлова Анна", "1980.1.2", "", "Договор 1; ООО Север", "2026.04.01", "2027.04.01",
             "Программа франшиза 10%"],
            ["Альтаир Страхование"], head, sub,
            ["2", "12", "Лисин Олег", "1981.1.2", "", "ООО Юг", "2026.04.01", "2027.04.01", "Без франшизы"],
            ["0", "13", "Нулев", "1981.1.2"]]
    got = records(spark, grid(spark, "f3", rows), [("f3", "alfa")])
    assert [r["full_name"] for r in got] == ["ОРЛОВА АННА", "ЛИСИН ОЛЕГ"]
    assert [r["policyholder"] for r in got] == ["ООО Север", "ООО Юг"]
    # a deductible clause becomes the row's comment; "Без франшизы" (no deductible) does not
    assert [r["row_comment"] for r in got] == ["Программа франшиза 10%", None]


def test_terminator_and_preamble(spark):
    rows = [["Зенит Жизнь"], ["Организация:", None, "ООО Парус"], ["Срок действия", "с 01.02.2026 по 31.01.2027"],
            ["№", "ФИО", "Дата рождения", "Номер полиса"],
            ["1", "Котов Кот", "01.01.1990", "77"],
            ["Всего клиентов: 1", None],
            ["2", "После Конца", "01.01.1990", "78"]]
    got = records(spark, grid(spark, "f4", rows), [("f4", "zetta")])
    assert [r["full_name"] for r in got] == ["КОТОВ КОТ"]
    assert (got[0]["policyholder"], got[0]["coverage_start"], got[0]["coverage_end"]) == \
        ("ООО Парус", "01.02.2026", "31.01.2027")


def test_missing_header_gives_no_records(spark):
    rows = [["Policy", "Start", "End"], ["1", "2", "3"]]
    sheet = grid(spark, "f5", rows)
    f = spark.createDataFrame([("f5", "luchi")], FMT)
    assert normalize.normalize_rosters(sheet, f).count() == 0
    status = normalize.header_status(sheet, f).collect()[0]
    assert not status.header_found and status.raises


def test_content_rules_and_clinic(spark):
    rows = [["Северный Щит: список застрахованных"], [None, "Прикрепить к Клинике Надежда Плюс"]]
    sheet = grid(spark, "f6", rows)
    rules = spark.createDataFrame([(1, "reso", ["северный щит"]), (2, "sber", ["список"])],
                                  "priority int, format string, keywords array<string>")
    assert detect.classify_by_content(sheet, rules).collect()[0].format == "reso"
    clinics = spark.createDataFrame([(0, "Клиника Надежда", "0001", ["надежда"], False),
                                     (1, "Клиника Надежда Плюс", "0002", ["надежда плюс"], False)],
                                    "priority int, name string, id string, keywords array<string>, "
                                    "extract_comment boolean")
    files = spark.createDataFrame([], "file_id string, mailbox string, uid bigint")
    msgs = spark.createDataFrame([], "mailbox string, uid bigint, subject string")
    got = enrich.match_clinics(sheet, files, msgs, clinics).collect()[0]
    assert got.clinic == "Клиника Надежда Плюс"   # the longer keyword wins
