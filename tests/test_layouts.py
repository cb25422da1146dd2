"""One hand-written grid per layout, with the records it must give.  All people are made up."""

import pytest

from rostermill.operators import normalize

BORN, FROM, TO = "01.02.1990", "01.03.2026", "28.02.2027"
SPLIT = ["№", "Фамилия", "Имя", "Отчество"]
PERSON = ["1", "Котова", "Анна", "Львовна"]

# Layout -> (rows of the first sheet, records as name, policy, start, end, insurer, policyholder).
CASES = {
    "absolut": (
        [["№", "ФИО", "Дата рождения", "№ полиса", "Полис: дата начала", "Дата окончания", "Страхователь"],
         ["1", "Котова Анна", BORN, "007", FROM, TO, "ООО Парус"],
         ["", "Руководитель отдела", None, None]],
        [("КОТОВА АННА", "007", FROM, TO, "Тихая Гавань", "ООО Парус")]),
    "vsk": (
        [["№", "ФИО", "Дата рождения", "Полис", "Дата прикрепления", "Дата открепления", "Место работы", "Холдинг"],
         ["1", "Котова Анна", BORN, "7", FROM, TO, "ООО Парус", "Группа Море"],
         ["2", "Лисин Олег", BORN, "8", FROM, TO, "ООО Парус", None],   # a blank holding is not filled from the workplace
         ["", "тел. 123"]],
        [("КОТОВА АННА", "7", FROM, TO, "Верста", "Группа Море"), ("ЛИСИН ОЛЕГ", "8", FROM, TO, "Верста", None)]),
    "energogarant": (
        [["№", "ФИО", "Дата рождения", "Полис", "Дата прикрепления", "Дата открепления", "Страхователь"],
         ["1", "Котова Анна", BORN, "7", FROM, TO, "ООО Парус"],
         ["", "С уважением,"]],
        [("КОТОВА АННА", "7", FROM, TO, "Меридиан-Полис", "ООО Парус")]),
    "psb": (
        [SPLIT + ["Дата рождения", "Полис", "Дата прикрепления", "Дата открепления", "Страхователь",
                  "Наименование страхователя"],
         PERSON + [BORN, "7", FROM, TO, "не тот", "ООО Парус"],
         ["", "Специалист"]],
        [("КОТОВА АННА ЛЬВОВНА", "7", FROM, TO, "Полярная Опора", "ООО Парус")]),
    "yugoriya": (
        [SPLIT + ["Дата рождения", "Полис", "Дата открепления", "Страхователь", "Страховая"],
         PERSON + [BORN, "7", TO, "ООО Парус", "Ладья-Север"],
         PERSON + [BORN, "8", TO, "ООО Парус", " "]],
        [("КОТОВА АННА ЛЬВОВНА", "7", None, TO, "Ладья-Север", "ООО Парус"),
         ("КОТОВА АННА ЛЬВОВНА", "8", None, TO, "Ладья", "ООО Парус")]),
    "luchi": (
        [SPLIT + ["Дата рождения", "Полис", "Дата начала", "Последний день", "Место работы"],
         PERSON + [BORN, "7", FROM, TO, "ООО Парус"],
         ["", "Генеральный директор"]],
        [("КОТОВА АННА ЛЬВОВНА", "7", FROM, TO, "Светлый Берег", "ООО Парус")]),
    "kaplife": (
        [SPLIT + ["Дата рождения", "Полис", "Дата начала", "Дата окончания", "Страхователь"],
         PERSON + [BORN, None, FROM, TO, "ООО Парус"],   # enrolments may lack a policy number
         ["", "Медицинский консультант"]],
        [("КОТОВА АННА ЛЬВОВНА", None, FROM, TO, "Вектор Жизни", "ООО Парус")]),
    "kaplife, correction": (
        [["№", "Ф.И.О. прежняя", "Ф.И.О. новая", "Дата рождения", "Полис", "Дата прикрепления", "Дата открепления"],
         ["1", "Мышкина Анна", "Котова Анна", BORN, "7", FROM, TO],
         ["2", "Лисин Олег", "Лисин Олег", BORN, None, FROM, TO]],   # corrections need a policy number
        [("КОТОВА АННА", "7", FROM, TO, "Вектор Жизни", None)]),
    "ingos": (
        [["Страхователь: ООО Старое"], [None, "СТРАХОВАТЕЛЬ:  ООО Парус"],
         SPLIT + ["Д.рожд.", "Полис", "Дата прикрепления", "Дата открепления"],
         PERSON + [BORN, "7", FROM, TO],
         ["", "Всего клиентов"]],
        [("КОТОВА АННА ЛЬВОВНА", "7", FROM, TO, "Опора-Гарант", "ООО Парус")]),
    "soglasie": (
        [["Организация:", None, "ООО Парус"], ["Прикрепление", "с " + FROM, "по " + TO],
         ["Открепление", "01.01.2030"],   # the end date is known by now
         SPLIT + ["Д/р", "Полис"],
         PERSON + [BORN, "7"]],
        [("КОТОВА АННА ЛЬВОВНА", "7", FROM, TO, "Согласный Путь", "ООО Парус")]),
    "euroins": (
        [["Прикрепление с 01.01.2020 по " + TO], ["Открепление " + FROM],   # a lone date is a start; the last one counts
         ["№", "Ф.И.О.", "Дата рождения", "Полис"],
         ["1", "Котова Анна", BORN, "7"],
         ["", "* в рамках программы"]],
        [("КОТОВА АННА", "7", FROM, TO, "Евразия-Полис", None)]),
    "renins": (
        [["Список сотрудников", None, "ООО Парус"], ["на срок", "с " + FROM, "по " + TO],
         ["№", "Фамилия, имя", "Дата рождения", "Полис"],
         ["1", "Котова Анна", BORN, "7"],
         ["2", "Ким", BORN, "8"],               # shorter than a whole name
         ["б/н", "Лисин Олег", BORN, "9"]],     # not numbered
        [("КОТОВА АННА", "7", FROM, TO, "Новый Рассвет", "ООО Парус")]),
    "generic": (
        [["Организация: ООО Старое"], ["Страхователь: ООО Парус"],
         [f"Срок действия {FROM} - {TO}"], ["Обслуживание 01.01.2020 - 01.01.2021"],
         ["№", "ФИО", "Д/р", "Полис", "Место работы", "Страховая компания"],
         ["1", "Котова Анна", BORN, "7", None, None],
         ["2", "Лисин Олег", BORN, "8", "ООО Юг", "Маяк"]],
        [("КОТОВА АННА", "7", FROM, TO, "Неизвестна (generic)", "ООО Парус"),
         ("ЛИСИН ОЛЕГ", "8", FROM, TO, "Маяк", "ООО Юг")]),
    "generic, split": (
        [SPLIT + ["Дата рождения", "Полис", "Начало", "Конец"],
         PERSON + [BORN, "7", FROM, TO],
         ["", "Страница 1"]],
        [("КОТОВА АННА ЛЬВОВНА", "7", FROM, TO, "Неизвестна (generic)", None)]),
}


@pytest.fixture(scope="module")
def found(spark):
    """Records of all grids, normalized in one run."""
    rows = [(case, 0, i, cells) for case, (grid, _) in CASES.items() for i, cells in enumerate(grid)]
    sheets = spark.createDataFrame(rows, "file_id string, sheet_idx int, row_idx int, cells array<string>")
    formats = spark.createDataFrame([(case, case.split(",")[0]) for case in CASES], "file_id string, format string")
    return normalize.normalize_rosters(sheets, formats).orderBy("file_id", "row_idx").collect()


@pytest.mark.parametrize("case", CASES)
def test_layout(found, case):
    mine = [r for r in found if r.file_id == case]
    assert [(r.full_name, r.policy_no, r.coverage_start, r.coverage_end, r.insurer, r.policyholder)
            for r in mine] == CASES[case][1]
    assert {r.birth_date for r in mine} == {BORN}
